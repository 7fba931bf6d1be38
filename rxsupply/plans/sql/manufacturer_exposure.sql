SELECT company_name, count(DISTINCT package_ndc) AS affected_packages, count(DISTINCT product_ndc) AS affected_products
FROM notebook_join WHERE company_name IS NOT NULL GROUP BY company_name
ORDER BY affected_packages DESC, company_name LIMIT 10
