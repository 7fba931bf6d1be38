WITH g AS (SELECT product_ndc, generic_name, count(DISTINCT package_ndc) AS affected_packages FROM notebook_join
           WHERE product_ndc IS NOT NULL AND generic_name IS NOT NULL GROUP BY product_ndc, generic_name
           HAVING count(DISTINCT package_ndc) > 1),
fc AS (SELECT product_ndc, generic_name, company_name FROM notebook_join
       WHERE product_ndc IS NOT NULL AND generic_name IS NOT NULL AND company_name IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY product_ndc, generic_name ORDER BY notice_record_no, package_record_no, package_position) = 1)
SELECT g.product_ndc, g.generic_name, fc.company_name, g.affected_packages
FROM g LEFT JOIN fc ON fc.product_ndc = g.product_ndc AND fc.generic_name = g.generic_name
ORDER BY g.affected_packages DESC, g.product_ndc, g.generic_name LIMIT 10
