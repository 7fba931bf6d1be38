SELECT count(*) AS total_shortages, count(DISTINCT lower(strip_accents(company_name))) AS affected_manufacturers,
       count(DISTINCT product_ndc) AS affected_products, count(*) FILTER (WHERE status = 'Current') AS current_shortages FROM shortages_with_ndc
