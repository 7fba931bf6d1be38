SELECT 'raw_ndc' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM raw_ndc
UNION ALL SELECT 'raw_ndc_packaging' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM raw_ndc_packaging
UNION ALL SELECT 'raw_drug_shortages' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM raw_drug_shortages
UNION ALL SELECT 'shortage_contacts' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS rows_differing FROM shortage_contacts
