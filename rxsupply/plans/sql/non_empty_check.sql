SELECT 'shortages_with_ndc_status' AS check_name, CASE WHEN count(*) > 0 THEN 'PASS' ELSE 'FAIL' END AS result,
       count(*) AS row_count FROM shortages_with_ndc
