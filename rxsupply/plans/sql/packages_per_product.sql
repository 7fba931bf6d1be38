SELECT product_ndc, count(*) AS package_rows FROM packages_wide GROUP BY product_ndc
ORDER BY package_rows DESC, product_ndc LIMIT 5
