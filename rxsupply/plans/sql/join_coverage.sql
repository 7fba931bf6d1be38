SELECT 'ndc_join_coverage' AS metric, count(*) AS total_rows, count(product_ndc) AS joined_rows,
       count(*) - count(product_ndc) AS unjoined_rows, CASE WHEN (count(*)) = 0 OR (count(*)) IS NULL THEN NULL ELSE CAST(sign((count(product_ndc)) * 100) * ((2 * abs(((count(product_ndc)) * 100) * 100) + (count(*))) // (2 * (count(*)))) AS DOUBLE) / 100 END AS join_success_pct
FROM shortages_with_ndc
