SELECT 'raw_ndc' AS dataset_name, true AS present, count(*) AS row_count FROM raw_ndc
UNION ALL SELECT 'raw_ndc_packaging' AS dataset_name, true AS present, count(*) AS row_count FROM raw_ndc_packaging
UNION ALL SELECT 'raw_drug_shortages' AS dataset_name, true AS present, count(*) AS row_count FROM raw_drug_shortages
UNION ALL SELECT 'shortage_contacts' AS dataset_name, true AS present, count(*) AS row_count FROM shortage_contacts
UNION ALL SELECT 'shortages_with_ndc' AS dataset_name, true AS present, count(*) AS row_count FROM shortages_with_ndc
UNION ALL SELECT 'current_package_shortages', true, count(*) FROM (
SELECT min(shortage_generic_name) AS generic_name, min(company_name) AS company_name, min(status) AS status,
       product_ndc, package_ndc, min(package_description) AS package_description,
       min(therapeutic_category) AS therapeutic_category, min(initial_posting_date) AS initial_posting_date,
       min(update_date) AS update_date
FROM shortages_with_ndc WHERE status = 'Current'
GROUP BY product_ndc, package_ndc, lower(strip_accents(shortage_generic_name)), lower(strip_accents(company_name)), lower(strip_accents(status)), lower(strip_accents(package_description)), lower(strip_accents(therapeutic_category)), lower(strip_accents(initial_posting_date)), lower(strip_accents(update_date))
)
UNION ALL SELECT 'multi_package_shortages', true, count(*) FROM (
SELECT product_ndc, min(shortage_generic_name) AS generic_name, min(company_name) AS manufacturer,
       count(DISTINCT package_ndc) AS affected_packages
FROM shortages_with_ndc WHERE product_ndc IS NOT NULL
GROUP BY product_ndc, lower(strip_accents(shortage_generic_name)), lower(strip_accents(company_name))
HAVING count(DISTINCT package_ndc) > 1
)
UNION ALL SELECT 'manufacturer_risk_analysis', true, count(*) FROM (
SELECT min(company_name) AS company_name,
       count(DISTINCT package_ndc) AS affected_packages,
       count(DISTINCT product_ndc) AS affected_products,
       count(DISTINCT CASE WHEN status = 'Current' THEN package_ndc END) AS current_shortage_packages
FROM shortages_with_ndc WHERE company_name IS NOT NULL
GROUP BY lower(strip_accents(company_name))
)
UNION ALL SELECT 'current_manufacturer_risk', true, count(*) FROM (
SELECT min(company_name) AS company_name,
       count(DISTINCT package_ndc) AS current_affected_packages,
       count(DISTINCT product_ndc) AS current_affected_products
FROM shortages_with_ndc WHERE status = 'Current' AND company_name IS NOT NULL
GROUP BY lower(strip_accents(company_name))
)
