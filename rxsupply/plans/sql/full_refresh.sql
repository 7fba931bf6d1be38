SELECT 'raw_ndc' AS table_name, count(*) AS row_count FROM raw_ndc UNION ALL SELECT 'raw_ndc_packaging' AS table_name, count(*) AS row_count FROM raw_ndc_packaging UNION ALL SELECT 'raw_drug_shortages' AS table_name, count(*) AS row_count FROM raw_drug_shortages UNION ALL SELECT 'shortage_contacts' AS table_name, count(*) AS row_count FROM shortage_contacts UNION ALL SELECT 'shortages_with_ndc' AS table_name, count(*) AS row_count FROM shortages_with_ndc
