WITH r AS (
    SELECT k, initial_posting_date AS ipd, CAST(timezone('UTC', landed_at) AS DATE) AS day, landed_at, revision_id,
           CASE lower(strip_accents(status)) WHEN 'current' THEN 'Current' WHEN 'to be discontinued' THEN 'To Be Discontinued' WHEN 'resolved' THEN 'Resolved' ELSE status END AS st, CASE WHEN regexp_full_match(update_date, '[0-9]{8}') THEN CAST(try_strptime(update_date, '%Y%m%d') AS DATE) WHEN regexp_full_match(update_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(update_date, '%m/%d/%Y') AS DATE) END AS d
    FROM (SELECT *, regexp_replace(package_ndc, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k FROM shortage_revisions)
    WHERE k IS NOT NULL AND k <> '' AND lower(k) <> 'nan'),
lab AS (SELECT p.package_ndc, n.labeler_name FROM raw_ndc_packaging p JOIN raw_ndc n ON n.product_ndc = p.product_ndc
        WHERE n.labeler_name IS NOT NULL),
nd AS (SELECT DISTINCT r.k, r.ipd, lower(strip_accents(lab.labeler_name)) AS lk FROM r JOIN lab ON lab.package_ndc = r.k),
days AS (SELECT DISTINCT nd.lk, r.day FROM r JOIN nd ON nd.k = r.k AND nd.ipd IS NOT DISTINCT FROM r.ipd),
state AS (
    SELECT days.lk, days.day,
           (SELECT r2.st FROM r r2
            WHERE r2.k = nd.k AND r2.ipd IS NOT DISTINCT FROM nd.ipd AND r2.day <= days.day
            ORDER BY (r2.d IS NOT NULL) DESC, r2.d DESC, r2.landed_at DESC, r2.revision_id DESC LIMIT 1) AS st
    FROM days JOIN nd ON nd.lk = days.lk),
counts AS (SELECT lk, day, count(*) FILTER (WHERE st = 'Current') AS n FROM state GROUP BY lk, day),
changes AS (SELECT lk, day, n, n - coalesce(lag(n) OVER (PARTITION BY lk ORDER BY day), 0) AS change FROM counts),
names AS (SELECT lower(strip_accents(labeler_name)) AS lk, min(labeler_name) AS labeler_name FROM lab GROUP BY 1)
SELECT names.labeler_name, changes.day AS landing_date, changes.n AS current_notices, changes.change
FROM changes JOIN names ON names.lk = changes.lk
WHERE changes.change <> 0
