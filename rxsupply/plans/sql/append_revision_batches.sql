SELECT batch_id, count(*) AS rows_appended, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM shortage_revisions GROUP BY batch_id
