SELECT product_ndc IS NOT NULL AS matched, count(*) AS row_count FROM notebook_join GROUP BY 1
