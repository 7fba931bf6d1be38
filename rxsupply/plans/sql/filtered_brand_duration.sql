SELECT drug_type, count(*) AS shortage_count, CASE WHEN (count(days)) = 0 OR (count(days)) IS NULL THEN NULL ELSE CAST(sign(sum(days)) * ((2 * abs((sum(days)) * 10) + (count(days))) // (2 * (count(days)))) AS DOUBLE) / 10 END AS avg_days_active
FROM (SELECT CASE WHEN brand_name IS NOT NULL AND brand_name <> '' THEN 'Branded' ELSE 'Generic/Unbranded' END AS drug_type, date_diff('day', initial_posting_date_dt, DATE '2026-02-08') AS days
      FROM shortages_with_ndc WHERE status = 'Current' AND initial_posting_date_dt IS NOT NULL)
GROUP BY drug_type
