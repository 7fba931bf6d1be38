WITH listed AS (
    SELECT package_ndc, product_ndc, replace(package_ndc, '-', '') AS plain,
           lpad(split_part(package_ndc, '-', 1), 5, '0') || lpad(split_part(package_ndc, '-', 2), 4, '0') || lpad(split_part(package_ndc, '-', 3), 2, '0') AS full_code
    FROM raw_ndc_packaging WHERE regexp_full_match(package_ndc, '[0-9]{1,5}-[0-9]{1,4}-[0-9]{1,2}')),
unlisted AS (
    SELECT shortage_id, package_ndc, regexp_full_match(package_ndc, '[0-9]{1,5}-[0-9]{1,4}-[0-9]{1,2}') AS split,
           lpad(split_part(package_ndc, '-', 1), 5, '0') || lpad(split_part(package_ndc, '-', 2), 4, '0') || lpad(split_part(package_ndc, '-', 3), 2, '0') AS full_code
    FROM shortages_with_ndc WHERE package_ndc NOT IN (SELECT package_ndc FROM raw_ndc_packaging))
SELECT u.shortage_id, any_value(u.package_ndc) AS package_ndc, count(l.package_ndc) AS candidates,
       CASE WHEN count(l.package_ndc) = 1 THEN min(l.package_ndc) END AS listed_package_ndc,
       CASE WHEN count(l.package_ndc) = 1 THEN min(l.product_ndc) END AS product_ndc
FROM unlisted u LEFT JOIN listed l
     ON (u.split AND u.full_code = l.full_code)
     OR (regexp_full_match(u.package_ndc, '[0-9]+') AND u.package_ndc IN (l.full_code, l.plain))
GROUP BY u.shortage_id
