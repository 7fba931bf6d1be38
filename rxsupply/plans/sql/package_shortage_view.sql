SELECT DISTINCT generic_name, company_name, status, description, product_ndc, package_ndc FROM notebook_join
