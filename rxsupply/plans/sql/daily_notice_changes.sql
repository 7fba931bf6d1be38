WITH r AS (
    SELECT k AS package_ndc, initial_posting_date, CAST(landed_at AS DATE) AS landing_date, landed_at, revision_id, company_name,
           CASE WHEN regexp_full_match(update_date, '[0-9]{8}') THEN CAST(try_strptime(update_date, '%Y%m%d') AS DATE) WHEN regexp_full_match(update_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(update_date, '%m/%d/%Y') AS DATE) END AS d,
           CASE lower(strip_accents(status)) WHEN 'current' THEN 'Current' WHEN 'to be discontinued' THEN 'To Be Discontinued' WHEN 'resolved' THEN 'Resolved' ELSE status END AS status,
           {'a': generic_name, 'b': company_name, 'c': presentation, 'd': therapeutic_category, 'e': update_date, 'f': contact_info, 'g': availability,
            'h': shortage_reason, 'i': update_type, 'j': discontinued_date, 'k': change_date, 'l': resolved_note, 'm': dosage_form} AS details
    FROM (SELECT * FROM (SELECT *, regexp_replace(package_ndc, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k FROM shortage_revisions) WHERE k IS NOT NULL AND k <> '' AND lower(k) <> 'nan')),
days AS (SELECT DISTINCT package_ndc, initial_posting_date, landing_date FROM r),
states AS (
    SELECT d.*, r.status, r.details, r.company_name
    FROM days d JOIN r ON r.package_ndc = d.package_ndc AND r.initial_posting_date IS NOT DISTINCT FROM d.initial_posting_date AND r.landing_date <= d.landing_date
    QUALIFY row_number() OVER (PARTITION BY d.package_ndc, d.initial_posting_date, d.landing_date ORDER BY r.d DESC NULLS LAST, r.landed_at DESC, r.revision_id DESC) = 1),
steps AS (
    SELECT *, row_number() OVER w AS step, lag(status) OVER w AS previous_status, lag(details) OVER w AS previous_details
    FROM states WINDOW w AS (PARTITION BY package_ndc, initial_posting_date ORDER BY landing_date))
SELECT landing_date, package_ndc, initial_posting_date,
       CASE WHEN step = 1 THEN 'new' WHEN status IS DISTINCT FROM previous_status THEN 'status' ELSE 'details' END AS change,
       previous_status, status, company_name
FROM steps WHERE step = 1 OR status IS DISTINCT FROM previous_status OR details IS DISTINCT FROM previous_details
