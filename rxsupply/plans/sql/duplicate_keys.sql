SELECT 'duplicate_shortage_ids' AS metric, count(*) AS duplicate_count
FROM (SELECT shortage_id FROM shortages_with_ndc GROUP BY shortage_id HAVING count(*) > 1)
