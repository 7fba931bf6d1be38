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
first_current AS (
    SELECT package_ndc, initial_posting_date, min(period_no) AS period_no FROM periods WHERE status = 'Current'
    GROUP BY package_ndc, initial_posting_date),
c AS (
    SELECT p.package_ndc, p.initial_posting_date, p.period_no, p.valid_from AS current_since
    FROM periods p JOIN first_current f ON p.package_ndc = f.package_ndc AND p.initial_posting_date IS NOT DISTINCT FROM f.initial_posting_date AND p.period_no = f.period_no),
first_resolved AS (
    SELECT c.package_ndc, c.initial_posting_date, c.current_since, min(p.period_no) AS period_no
    FROM c JOIN periods p ON p.package_ndc = c.package_ndc AND p.initial_posting_date IS NOT DISTINCT FROM c.initial_posting_date AND p.status = 'Resolved' AND p.period_no > c.period_no
    GROUP BY c.package_ndc, c.initial_posting_date, c.current_since),
examples AS (
    SELECT r.package_ndc, r.initial_posting_date, date_diff('day', r.current_since, p.valid_from) AS days
    FROM first_resolved r JOIN periods p ON p.package_ndc = r.package_ndc AND p.initial_posting_date IS NOT DISTINCT FROM r.initial_posting_date AND p.period_no = r.period_no),
newest AS (
SELECT revision_id, batch_id, landed_at, k AS package_ndc, generic_name, company_name, status, presentation,
       therapeutic_category, initial_posting_date, update_date, contact_info, availability, shortage_reason, update_type,
       discontinued_date, change_date, resolved_note, dosage_form
FROM (SELECT * FROM (SELECT *, regexp_replace(package_ndc, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k FROM shortage_revisions) WHERE k IS NOT NULL AND k <> '' AND lower(k) <> 'nan')
QUALIFY row_number() OVER (PARTITION BY k, initial_posting_date
                           ORDER BY CASE WHEN regexp_full_match(update_date, '[0-9]{8}') THEN CAST(try_strptime(update_date, '%Y%m%d') AS DATE) WHEN regexp_full_match(update_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(update_date, '%m/%d/%Y') AS DATE) END DESC NULLS LAST, landed_at DESC, revision_id DESC) = 1
),
x AS (
    SELECT e.days, n.therapeutic_category[1] AS area
    FROM examples e JOIN newest n ON n.package_ndc = e.package_ndc AND n.initial_posting_date IS NOT DISTINCT FROM e.initial_posting_date)
SELECT min(area) AS therapeutic_area, count(*) AS resolved_notices,
       quantile_cont(days, 0.5) AS median_days, avg(days) AS mean_days
FROM x GROUP BY lower(strip_accents(area))
