SELECT 'raw_ndc' AS table_name, 'product_ndc' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE product_ndc IS NULL) AS null_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc' AS table_name, 'generic_name' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE generic_name IS NULL) AS null_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc' AS table_name, 'labeler_name' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE labeler_name IS NULL) AS null_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc' AS table_name, 'brand_name' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE brand_name IS NULL) AS null_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc' AS table_name, 'finished' AS column_name, 'boolean' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE finished IS NULL) AS null_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc' AS table_name, 'marketing_category' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE marketing_category IS NULL) AS null_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc' AS table_name, 'dosage_form' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE dosage_form IS NULL) AS null_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc' AS table_name, 'route' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE route IS NULL) AS null_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc' AS table_name, 'product_type' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE product_type IS NULL) AS null_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc' AS table_name, 'marketing_start_date' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE marketing_start_date IS NULL) AS null_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc' AS table_name, 'application_number' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE application_number IS NULL) AS null_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc_packaging' AS table_name, 'package_ndc' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE package_ndc IS NULL) AS null_count FROM raw_ndc_packaging
UNION ALL SELECT 'raw_ndc_packaging' AS table_name, 'product_ndc' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE product_ndc IS NULL) AS null_count FROM raw_ndc_packaging
UNION ALL SELECT 'raw_ndc_packaging' AS table_name, 'description' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE description IS NULL) AS null_count FROM raw_ndc_packaging
UNION ALL SELECT 'raw_ndc_packaging' AS table_name, 'marketing_start_date' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE marketing_start_date IS NULL) AS null_count FROM raw_ndc_packaging
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'shortage_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE shortage_id IS NULL) AS null_count FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'package_ndc' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE package_ndc IS NULL) AS null_count FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'generic_name' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE generic_name IS NULL) AS null_count FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'company_name' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE company_name IS NULL) AS null_count FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'status' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'therapeutic_category' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE therapeutic_category IS NULL) AS null_count FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'initial_posting_date' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE initial_posting_date IS NULL) AS null_count FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'update_date' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE update_date IS NULL) AS null_count FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'dosage_form' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE dosage_form IS NULL) AS null_count FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'reason' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE reason IS NULL) AS null_count FROM raw_drug_shortages
UNION ALL SELECT 'shortage_contacts' AS table_name, 'contact_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE contact_id IS NULL) AS null_count FROM shortage_contacts
UNION ALL SELECT 'shortage_contacts' AS table_name, 'shortage_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE shortage_id IS NULL) AS null_count FROM shortage_contacts
UNION ALL SELECT 'shortage_contacts' AS table_name, 'contact_info' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE contact_info IS NULL) AS null_count FROM shortage_contacts
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'shortage_id' AS column_name, 'bigint' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE shortage_id IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'package_ndc' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE package_ndc IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'shortage_generic_name' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE shortage_generic_name IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'company_name' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE company_name IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'status' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'therapeutic_category' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE therapeutic_category IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'initial_posting_date' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE initial_posting_date IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'update_date' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE update_date IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'initial_posting_date_dt' AS column_name, 'date' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE initial_posting_date_dt IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'update_date_dt' AS column_name, 'date' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE update_date_dt IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'shortage_dosage_form' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE shortage_dosage_form IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'reason' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE reason IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'product_ndc' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE product_ndc IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'package_description' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE package_description IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'package_marketing_start_date' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE package_marketing_start_date IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'ndc_generic_name' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE ndc_generic_name IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'manufacturer' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE manufacturer IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'brand_name' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE brand_name IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'finished' AS column_name, 'boolean' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE finished IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'marketing_category' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE marketing_category IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'ndc_dosage_form' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE ndc_dosage_form IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'route' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE route IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'product_type' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE product_type IS NULL) AS null_count FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc' AS table_name, 'application_number' AS column_name, 'string' AS data_type, count(*) AS row_count, count(*) FILTER (WHERE application_number IS NULL) AS null_count FROM shortages_with_ndc
