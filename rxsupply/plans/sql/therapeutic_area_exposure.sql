WITH r AS (
    SELECT s.k AS package_ndc, nullif(s.company_name, '') AS company_name, unnest(s.therapeutic_category) AS area
    FROM sn_keyed s
    WHERE s.k IS NOT NULL AND s.k <> '' AND lower(s.k) <> 'nan' AND CASE lower(strip_accents(nullif(s.status, ''))) WHEN 'current' THEN 'Current' WHEN 'to be discontinued' THEN 'To Be Discontinued' WHEN 'resolved' THEN 'Resolved' ELSE nullif(s.status, '') END = 'Current')
SELECT min(r.area) AS therapeutic_area, count(*) AS current_shortages,
       count(DISTINCT lower(strip_accents(r.company_name))) AS companies, count(DISTINCT r.package_ndc) AS packages,
       count(DISTINCT p.product_ndc) AS products
FROM r LEFT JOIN raw_ndc_packaging p ON p.package_ndc = r.package_ndc
WHERE r.area IS NOT NULL
GROUP BY lower(strip_accents(r.area))
