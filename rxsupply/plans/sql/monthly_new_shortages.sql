SELECT CAST(date_trunc('month', initial_posting_date_dt) AS DATE) AS month, count(*) AS new_notices,
       count(*) FILTER (WHERE status = 'Current') AS current_notices, count(DISTINCT lower(strip_accents(company_name))) AS companies
FROM shortages_with_ndc WHERE initial_posting_date_dt IS NOT NULL GROUP BY 1
