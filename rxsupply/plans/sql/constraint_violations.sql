SELECT 'raw_ndc' AS table_name, 'product_ndc' AS column_name, 'primary_key' AS rule, count(*) FILTER (WHERE product_ndc IS NULL) + (count(product_ndc) - count(DISTINCT product_ndc)) AS violation_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc_packaging' AS table_name, 'package_ndc' AS column_name, 'primary_key' AS rule, count(*) FILTER (WHERE package_ndc IS NULL) + (count(package_ndc) - count(DISTINCT package_ndc)) AS violation_count FROM raw_ndc_packaging
UNION ALL SELECT 'raw_drug_shortages' AS table_name, 'shortage_id' AS column_name, 'primary_key' AS rule, count(*) FILTER (WHERE shortage_id IS NULL) + (count(shortage_id) - count(DISTINCT shortage_id)) AS violation_count FROM raw_drug_shortages
UNION ALL SELECT 'shortage_contacts' AS table_name, 'contact_id' AS column_name, 'primary_key' AS rule, count(*) FILTER (WHERE contact_id IS NULL) + (count(contact_id) - count(DISTINCT contact_id)) AS violation_count FROM shortage_contacts
UNION ALL SELECT 'raw_ndc_packaging', 'product_ndc', 'foreign_key', count(*) FROM raw_ndc_packaging p WHERE p.product_ndc IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_ndc n WHERE n.product_ndc = p.product_ndc)
UNION ALL SELECT 'shortage_contacts', 'shortage_id', 'foreign_key', count(*) FROM shortage_contacts c WHERE c.shortage_id IS NULL OR NOT EXISTS (SELECT 1 FROM raw_drug_shortages s WHERE s.shortage_id = c.shortage_id)
UNION ALL SELECT 'raw_ndc', 'product_ndc', 'width', count(*) FILTER (WHERE length(product_ndc) > 20) FROM raw_ndc
UNION ALL SELECT 'raw_ndc', 'marketing_category', 'width', count(*) FILTER (WHERE length(marketing_category) > 100) FROM raw_ndc
UNION ALL SELECT 'raw_ndc', 'product_type', 'width', count(*) FILTER (WHERE length(product_type) > 150) FROM raw_ndc
UNION ALL SELECT 'raw_ndc', 'application_number', 'width', count(*) FILTER (WHERE length(application_number) > 50) FROM raw_ndc
UNION ALL SELECT 'raw_ndc', 'marketing_start_date', 'width', count(*) FILTER (WHERE length(marketing_start_date) > 20) FROM raw_ndc
UNION ALL SELECT 'raw_ndc_packaging', 'product_ndc', 'width', count(*) FILTER (WHERE length(product_ndc) > 20) FROM raw_ndc_packaging
UNION ALL SELECT 'raw_ndc_packaging', 'package_ndc', 'width', count(*) FILTER (WHERE length(package_ndc) > 30) FROM raw_ndc_packaging
UNION ALL SELECT 'raw_ndc_packaging', 'marketing_start_date', 'width', count(*) FILTER (WHERE length(marketing_start_date) > 20) FROM raw_ndc_packaging
UNION ALL SELECT 'raw_drug_shortages', 'package_ndc', 'width', count(*) FILTER (WHERE length(package_ndc) > 30) FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages', 'status', 'width', count(*) FILTER (WHERE length(status) > 50) FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages', 'initial_posting_date', 'width', count(*) FILTER (WHERE length(initial_posting_date) > 20) FROM raw_drug_shortages
UNION ALL SELECT 'raw_drug_shortages', 'update_date', 'width', count(*) FILTER (WHERE length(update_date) > 20) FROM raw_drug_shortages
UNION ALL SELECT 'shortages_with_ndc', 'product_ndc', 'width', count(*) FILTER (WHERE length(product_ndc) > 20) FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc', 'package_ndc', 'width', count(*) FILTER (WHERE length(package_ndc) > 30) FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc', 'status', 'width', count(*) FILTER (WHERE length(status) > 50) FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc', 'marketing_category', 'width', count(*) FILTER (WHERE length(marketing_category) > 100) FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc', 'product_type', 'width', count(*) FILTER (WHERE length(product_type) > 100) FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc', 'application_number', 'width', count(*) FILTER (WHERE length(application_number) > 50) FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc', 'package_marketing_start_date', 'width', count(*) FILTER (WHERE length(package_marketing_start_date) > 20) FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc', 'initial_posting_date', 'width', count(*) FILTER (WHERE length(initial_posting_date) > 20) FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc', 'update_date', 'width', count(*) FILTER (WHERE length(update_date) > 20) FROM shortages_with_ndc
UNION ALL SELECT 'shortages_with_ndc', 'company_name', 'width', count(*) FILTER (WHERE length(company_name) > 255) FROM shortages_with_ndc
