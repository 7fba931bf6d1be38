SELECT metric AS check_name, CAST(join_success_pct AS DOUBLE) AS value, CASE WHEN join_success_pct >= 80 THEN 'PASS' ELSE 'FAIL' END AS result FROM (
SELECT 'ndc_join_coverage' AS metric, count(*) AS total_rows, count(product_ndc) AS joined_rows,
       count(*) - count(product_ndc) AS unjoined_rows, CASE WHEN (count(*)) = 0 OR (count(*)) IS NULL THEN NULL ELSE CAST(sign((count(product_ndc)) * 100) * ((2 * abs(((count(product_ndc)) * 100) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS join_success_pct
FROM shortages_with_ndc
)
UNION ALL
SELECT metric, CAST(issue_count AS DOUBLE), CASE WHEN 100 * issue_count > (SELECT count(*) FROM shortages_with_ndc) * CASE metric WHEN 'missing_package_ndc' THEN 0 WHEN 'missing_company_name' THEN 10 ELSE 5 END THEN 'FAIL' ELSE 'PASS' END FROM (
SELECT 'missing_package_ndc' AS metric, count(*) FILTER (WHERE coalesce(trim(package_ndc), '') = '') AS issue_count FROM shortages_with_ndc UNION ALL SELECT 'missing_company_name' AS metric, count(*) FILTER (WHERE coalesce(trim(company_name), '') = '') AS issue_count FROM shortages_with_ndc UNION ALL SELECT 'missing_status' AS metric, count(*) FILTER (WHERE coalesce(trim(status), '') = '') AS issue_count FROM shortages_with_ndc
)
UNION ALL
SELECT metric, CAST(duplicate_count AS DOUBLE), CASE WHEN duplicate_count > 0 THEN 'FAIL' ELSE 'PASS' END FROM (
SELECT 'duplicate_shortage_ids' AS metric, count(*) AS duplicate_count
FROM (SELECT shortage_id FROM shortages_with_ndc GROUP BY shortage_id HAVING count(*) > 1)
)
UNION ALL
SELECT metric, CAST(invalid_count AS DOUBLE), CASE WHEN 100 * invalid_count > (SELECT count(*) FROM shortages_with_ndc) * CASE WHEN metric LIKE 'invalid%' THEN 25 ELSE 5 END THEN 'FAIL' ELSE 'PASS' END FROM (
SELECT 'invalid_initial_posting_date_dt' AS metric, count(*) FILTER (WHERE initial_posting_date IS NOT NULL AND initial_posting_date <> '' AND NOT (regexp_full_match(initial_posting_date, '[0-9]{8}') OR regexp_full_match(initial_posting_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'))) AS invalid_count FROM shortages_with_ndc UNION ALL SELECT 'invalid_update_date_dt' AS metric, count(*) FILTER (WHERE update_date IS NOT NULL AND update_date <> '' AND NOT (regexp_full_match(update_date, '[0-9]{8}') OR regexp_full_match(update_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'))) AS invalid_count FROM shortages_with_ndc UNION ALL SELECT 'unparseable_initial_posting_date_dt' AS metric, count(*) FILTER (WHERE initial_posting_date IS NOT NULL AND (regexp_full_match(initial_posting_date, '[0-9]{8}') OR regexp_full_match(initial_posting_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')) AND initial_posting_date_dt IS NULL) AS invalid_count FROM shortages_with_ndc UNION ALL SELECT 'unparseable_update_date_dt' AS metric, count(*) FILTER (WHERE update_date IS NOT NULL AND (regexp_full_match(update_date, '[0-9]{8}') OR regexp_full_match(update_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')) AND update_date_dt IS NULL) AS invalid_count FROM shortages_with_ndc
)
UNION ALL
SELECT check_name, CAST(row_count AS DOUBLE), CASE WHEN row_count >= 1 THEN 'PASS' ELSE 'FAIL' END FROM (
SELECT 'shortages_with_ndc_status' AS check_name, CASE WHEN count(*) > 0 THEN 'PASS' ELSE 'FAIL' END AS result,
       count(*) AS row_count FROM shortages_with_ndc
)
UNION ALL
SELECT metric, CAST(date_diff('day', most_recent_update, DATE '2026-02-08') AS DOUBLE), CASE WHEN date_diff('day', most_recent_update, DATE '2026-02-08') <= 400 THEN 'PASS' ELSE 'FAIL' END FROM (
SELECT 'latest_update_date' AS metric, max(update_date_dt) AS most_recent_update FROM shortages_with_ndc
)
UNION ALL
SELECT table_name || '.' || column_name || '.' || rule, CAST(violation_count AS DOUBLE), CASE WHEN violation_count > 0 THEN 'FAIL' ELSE 'PASS' END FROM (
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
)
