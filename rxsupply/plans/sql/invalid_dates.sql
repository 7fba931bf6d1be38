SELECT 'invalid_initial_posting_date_dt' AS metric, count(*) FILTER (WHERE initial_posting_date IS NOT NULL AND initial_posting_date <> '' AND NOT (regexp_full_match(initial_posting_date, '[0-9]{8}') OR regexp_full_match(initial_posting_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'))) AS invalid_count FROM shortages_with_ndc UNION ALL SELECT 'invalid_update_date_dt' AS metric, count(*) FILTER (WHERE update_date IS NOT NULL AND update_date <> '' AND NOT (regexp_full_match(update_date, '[0-9]{8}') OR regexp_full_match(update_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'))) AS invalid_count FROM shortages_with_ndc UNION ALL SELECT 'unparseable_initial_posting_date_dt' AS metric, count(*) FILTER (WHERE initial_posting_date IS NOT NULL AND (regexp_full_match(initial_posting_date, '[0-9]{8}') OR regexp_full_match(initial_posting_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')) AND initial_posting_date_dt IS NULL) AS invalid_count FROM shortages_with_ndc UNION ALL SELECT 'unparseable_update_date_dt' AS metric, count(*) FILTER (WHERE update_date IS NOT NULL AND (regexp_full_match(update_date, '[0-9]{8}') OR regexp_full_match(update_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')) AND update_date_dt IS NULL) AS invalid_count FROM shortages_with_ndc
