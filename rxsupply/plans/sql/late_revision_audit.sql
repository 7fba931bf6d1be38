WITH r AS (SELECT revision_id, k AS package_ndc, initial_posting_date, landed_at, CASE WHEN regexp_full_match(update_date, '[0-9]{8}') THEN CAST(try_strptime(update_date, '%Y%m%d') AS DATE) WHEN regexp_full_match(update_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(update_date, '%m/%d/%Y') AS DATE) END AS update_date_dt
           FROM (SELECT * FROM (SELECT *, regexp_replace(package_ndc, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k FROM shortage_revisions) WHERE k IS NOT NULL AND k <> '' AND lower(k) <> 'nan'))
SELECT a.revision_id, a.package_ndc, a.initial_posting_date, a.landed_at, a.update_date_dt, min(b.landed_at) AS newer_landed_at
FROM r a JOIN r b ON a.package_ndc = b.package_ndc AND a.initial_posting_date IS NOT DISTINCT FROM b.initial_posting_date
 AND b.update_date_dt > a.update_date_dt AND b.landed_at < a.landed_at
GROUP BY a.revision_id, a.package_ndc, a.initial_posting_date, a.landed_at, a.update_date_dt
