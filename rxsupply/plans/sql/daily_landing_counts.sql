SELECT landing_date, count(DISTINCT batch_id) AS batches, count(*) AS rows,
       count(DISTINCT struct_pack(a := k, b := initial_posting_date)) AS notices,
       count(*) FILTER (WHERE landed_at > first_landed) AS redelivered_rows
FROM (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, batch_id, landed_at, regexp_replace(package_ndc, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k,
             initial_posting_date, min(landed_at) OVER (PARTITION BY package_ndc, generic_name, company_name, status, presentation, therapeutic_category, initial_posting_date, update_date, contact_info, availability, shortage_reason, update_type, discontinued_date, change_date, resolved_note, dosage_form) AS first_landed
      FROM shortage_revisions)
GROUP BY landing_date
