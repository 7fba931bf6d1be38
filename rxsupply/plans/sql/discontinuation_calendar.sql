WITH w AS (
SELECT revision_id, batch_id, landed_at, k AS package_ndc, generic_name, company_name, status, presentation,
       therapeutic_category, initial_posting_date, update_date, contact_info, availability, shortage_reason, update_type,
       discontinued_date, change_date, resolved_note, dosage_form
FROM (SELECT * FROM (SELECT *, regexp_replace(package_ndc, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k FROM shortage_revisions) WHERE k IS NOT NULL AND k <> '' AND lower(k) <> 'nan')
QUALIFY row_number() OVER (PARTITION BY k, initial_posting_date
                           ORDER BY CASE WHEN regexp_full_match(update_date, '[0-9]{8}') THEN CAST(try_strptime(update_date, '%Y%m%d') AS DATE) WHEN regexp_full_match(update_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(update_date, '%m/%d/%Y') AS DATE) END DESC NULLS LAST, landed_at DESC, revision_id DESC) = 1
)
SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(discontinued_date, '[0-9]{8}') THEN CAST(try_strptime(discontinued_date, '%Y%m%d') AS DATE) WHEN regexp_full_match(discontinued_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(discontinued_date, '%m/%d/%Y') AS DATE) END) AS DATE) AS month, count(*) AS notices,
       count(DISTINCT lower(strip_accents(company_name))) AS companies, count(DISTINCT package_ndc) AS packages
FROM w WHERE CASE lower(strip_accents(status)) WHEN 'current' THEN 'Current' WHEN 'to be discontinued' THEN 'To Be Discontinued' WHEN 'resolved' THEN 'Resolved' ELSE status END = 'To Be Discontinued'
GROUP BY 1
