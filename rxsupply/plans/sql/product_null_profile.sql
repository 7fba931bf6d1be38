SELECT 'product_ndc' AS column_name, CAST(count(*) FILTER (WHERE product_ndc IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM products_wide
UNION ALL SELECT 'generic_name' AS column_name, CAST(count(*) FILTER (WHERE generic_name IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM products_wide
UNION ALL SELECT 'labeler_name' AS column_name, CAST(count(*) FILTER (WHERE labeler_name IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM products_wide
UNION ALL SELECT 'brand_name' AS column_name, CAST(count(*) FILTER (WHERE brand_name IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM products_wide
UNION ALL SELECT 'finished' AS column_name, CAST(count(*) FILTER (WHERE finished IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM products_wide
UNION ALL SELECT 'marketing_category' AS column_name, CAST(count(*) FILTER (WHERE marketing_category IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM products_wide
UNION ALL SELECT 'dosage_form' AS column_name, CAST(count(*) FILTER (WHERE dosage_form IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM products_wide
UNION ALL SELECT 'route' AS column_name, CAST(count(*) FILTER (WHERE route IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM products_wide
UNION ALL SELECT 'product_type' AS column_name, CAST(count(*) FILTER (WHERE product_type IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM products_wide
UNION ALL SELECT 'marketing_start_date' AS column_name, CAST(count(*) FILTER (WHERE marketing_start_date IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM products_wide
UNION ALL SELECT 'application_number' AS column_name, CAST(count(*) FILTER (WHERE application_number IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM products_wide
UNION ALL SELECT 'listing_expiration_date' AS column_name, CAST(count(*) FILTER (WHERE listing_expiration_date IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM products_wide
UNION ALL SELECT 'marketing_end_date' AS column_name, CAST(count(*) FILTER (WHERE marketing_end_date IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM products_wide
UNION ALL SELECT 'pharm_class' AS column_name, CAST(count(*) FILTER (WHERE pharm_class IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM products_wide
UNION ALL SELECT 'dea_schedule' AS column_name, CAST(count(*) FILTER (WHERE dea_schedule IS NULL) AS DOUBLE) / count(*) AS null_fraction FROM products_wide
