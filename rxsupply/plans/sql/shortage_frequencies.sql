SELECT 'status' AS column_name, status AS value, count(*) AS row_count FROM notebook_join WHERE status IS NOT NULL GROUP BY status
UNION ALL SELECT * FROM (SELECT 'therapeutic_category' AS column_name, v AS value, count(*) AS row_count FROM (SELECT CASE WHEN therapeutic_category IS NULL THEN NULL ELSE '[' || array_to_string(list_transform(therapeutic_category, lambda x: '''' || x || ''''), ', ') || ']' END AS v FROM notebook_join) WHERE v IS NOT NULL GROUP BY v ORDER BY row_count DESC, v LIMIT 10)
UNION ALL SELECT * FROM (SELECT 'dosage_form' AS column_name, v AS value, count(*) AS row_count FROM (SELECT dosage_form AS v FROM notebook_join) WHERE v IS NOT NULL GROUP BY v ORDER BY row_count DESC, v LIMIT 10)
UNION ALL SELECT * FROM (SELECT 'company_name' AS column_name, v AS value, count(*) AS row_count FROM (SELECT company_name AS v FROM notebook_join) WHERE v IS NOT NULL GROUP BY v ORDER BY row_count DESC, v LIMIT 10)
