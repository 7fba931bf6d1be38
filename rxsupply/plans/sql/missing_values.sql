SELECT 'missing_package_ndc' AS metric, count(*) FILTER (WHERE coalesce(trim(package_ndc), '') = '') AS issue_count FROM shortages_with_ndc UNION ALL SELECT 'missing_company_name' AS metric, count(*) FILTER (WHERE coalesce(trim(company_name), '') = '') AS issue_count FROM shortages_with_ndc UNION ALL SELECT 'missing_status' AS metric, count(*) FILTER (WHERE coalesce(trim(status), '') = '') AS issue_count FROM shortages_with_ndc
