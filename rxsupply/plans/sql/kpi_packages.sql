SELECT count(*) AS total, count(*) FILTER (WHERE status = 'Current') AS current,
       count(DISTINCT lower(strip_accents(company_name))) AS manufacturers, count(DISTINCT package_ndc) AS packages FROM shortages_with_ndc
