SELECT shortage_id, company_name AS manufacturer, shortage_generic_name AS drug_name, brand_name,
       shortage_dosage_form AS dosage_form, package_description, product_type, date_diff('day', initial_posting_date_dt, DATE '2026-02-08') AS days_active
FROM shortages_with_ndc WHERE status = 'Current' AND product_ndc IS NOT NULL
ORDER BY days_active DESC NULLS LAST, shortage_id LIMIT 50
