SELECT shortage_id, package_ndc, shortage_generic_name, company_name, status FROM shortages_with_ndc WHERE product_ndc IS NULL ORDER BY shortage_id DESC LIMIT 15
