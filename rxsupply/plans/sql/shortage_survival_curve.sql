WITH periods AS (
    WITH r AS (SELECT k AS package_ndc, initial_posting_date, CASE lower(strip_accents(status)) WHEN 'current' THEN 'Current' WHEN 'to be discontinued' THEN 'To Be Discontinued' WHEN 'resolved' THEN 'Resolved' ELSE status END AS status,
                      CASE WHEN regexp_full_match(update_date, '[0-9]{8}') THEN CAST(try_strptime(update_date, '%Y%m%d') AS DATE) WHEN regexp_full_match(update_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(update_date, '%m/%d/%Y') AS DATE) END AS d, landed_at, revision_id FROM (SELECT * FROM (SELECT *, regexp_replace(package_ndc, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k FROM shortage_revisions) WHERE k IS NOT NULL AND k <> '' AND lower(k) <> 'nan')),
    o AS (SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY package_ndc, initial_posting_date, status ORDER BY d, landed_at, revision_id) AS isl,
                 row_number() OVER w AS rn
          FROM r WHERE d IS NOT NULL AND status IS NOT NULL
          WINDOW w AS (PARTITION BY package_ndc, initial_posting_date ORDER BY d, landed_at, revision_id)),
    p AS (SELECT package_ndc, initial_posting_date, status, isl, min(rn) AS first_rn, min(d) AS valid_from, count(*) AS versions
          FROM o GROUP BY package_ndc, initial_posting_date, status, isl)
    SELECT package_ndc, initial_posting_date,
           row_number() OVER (PARTITION BY package_ndc, initial_posting_date ORDER BY first_rn) AS period_no,
           status, valid_from,
           lead(valid_from) OVER (PARTITION BY package_ndc, initial_posting_date ORDER BY first_rn) AS valid_to,
           versions
    FROM p
),
linked AS (SELECT *, lead(status) OVER (PARTITION BY package_ndc, initial_posting_date ORDER BY period_no) AS next_status FROM periods),
observed AS (
    SELECT CASE WHEN n.brand_name <> '' THEN 'Branded Drug' ELSE 'Generic/Unbranded' END AS drug_type,
           date_diff('day', valid_from, coalesce(valid_to, DATE '2026-02-08')) AS days, coalesce(next_status = 'Resolved', false) AS solved
    FROM linked l LEFT JOIN raw_ndc_packaging p ON l.package_ndc = p.package_ndc LEFT JOIN raw_ndc n ON p.product_ndc = n.product_ndc
    WHERE status = 'Current' AND (valid_to IS NOT NULL OR valid_from <= DATE '2026-02-08')),
steps AS (
    SELECT drug_type, days, count_if(solved) AS resolved,
           (SELECT count(*) FROM observed o WHERE o.drug_type = observed.drug_type AND o.days >= observed.days) AS at_risk
    FROM observed GROUP BY drug_type, days HAVING count_if(solved) > 0)
SELECT drug_type, days, at_risk, resolved,
       (SELECT product(1 - s.resolved / s.at_risk) FROM steps s WHERE s.drug_type = steps.drug_type AND s.days <= steps.days) AS share_unresolved
FROM steps
