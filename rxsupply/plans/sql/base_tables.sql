-- Base tables and the enriched table, for DuckDB over the landed sources
-- (ndc_directory, shortage_notices). Every query's reference SQL is evaluated after these
-- common table expressions. Edge white space is the Unicode White_Space set plus 0x1C-0x1F.
nd_keyed AS (
    SELECT *,
           regexp_replace(product_ndc, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k
    FROM ndc_directory
),
raw_ndc AS (
    SELECT k AS product_ndc,
           nullif(generic_name, '') AS generic_name,
           nullif(labeler_name, '') AS labeler_name,
           nullif(brand_name, '') AS brand_name,
           finished,
           nullif(marketing_category, '') AS marketing_category,
           nullif(dosage_form, '') AS dosage_form,
           CASE WHEN route IS NULL THEN NULL
                ELSE '[' || array_to_string(list_transform(route, lambda x: '''' || x || ''''), ', ') || ']' END AS route,
           nullif(product_type, '') AS product_type,
           nullif(marketing_start_date, '') AS marketing_start_date,
           nullif(application_number, '') AS application_number
    FROM nd_keyed
    WHERE k IS NOT NULL AND k <> '' AND lower(k) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY record_no) = 1
),
pkg_elements AS (
    SELECT record_no, pos - 1 AS position, product_ndc AS parent_product_ndc,
           packaging[pos].package_ndc AS package_ndc,
           packaging[pos].description AS description,
           packaging[pos].marketing_start_date AS marketing_start_date,
           packaging[pos].marketing_end_date AS marketing_end_date
    FROM (SELECT record_no, product_ndc, packaging, generate_subscripts(packaging, 1) AS pos FROM ndc_directory)
),
pkg_keyed AS (
    SELECT *,
           regexp_replace(package_ndc, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k,
           regexp_replace(parent_product_ndc, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS pk
    FROM pkg_elements
),
raw_ndc_packaging AS (
    SELECT k AS package_ndc,
           CASE WHEN pk IS NULL OR pk = '' OR lower(pk) = 'nan' THEN NULL ELSE pk END AS product_ndc,
           nullif(description, '') AS description,
           nullif(marketing_start_date, '') AS marketing_start_date
    FROM pkg_keyed
    WHERE k IS NOT NULL AND k <> '' AND lower(k) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY k ORDER BY record_no, position) = 1
),
sn_keyed AS (
    SELECT *,
           regexp_replace(package_ndc, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k
    FROM shortage_notices
),
shortage_base AS (
    SELECT row_number() OVER (ORDER BY record_no) AS shortage_id,
           record_no,
           k AS package_ndc,
           nullif(generic_name, '') AS generic_name,
           nullif(company_name, '') AS company_name,
           nullif(status, '') AS status,
           CASE WHEN therapeutic_category IS NULL THEN NULL
                ELSE '[' || array_to_string(list_transform(therapeutic_category, lambda x: '''' || x || ''''), ', ') || ']' END AS therapeutic_category,
           nullif(initial_posting_date, '') AS initial_posting_date,
           nullif(update_date, '') AS update_date,
           nullif(presentation, '') AS dosage_form,
           CAST(NULL AS VARCHAR) AS reason,
           contact_info
    FROM sn_keyed
    WHERE k IS NOT NULL AND k <> '' AND lower(k) <> 'nan'
),
raw_drug_shortages AS (
    SELECT shortage_id, package_ndc, generic_name, company_name, status, therapeutic_category,
           initial_posting_date, update_date, dosage_form, reason
    FROM shortage_base
),
shortage_contacts AS (
    SELECT row_number() OVER (ORDER BY c.first_record) AS contact_id, f.shortage_id, c.contact_info
    FROM (SELECT package_ndc, contact_info, min(record_no) AS first_record
          FROM shortage_base
          WHERE contact_info IS NOT NULL AND contact_info <> ''
          GROUP BY package_ndc, contact_info) c
    JOIN (SELECT package_ndc, min(shortage_id) AS shortage_id FROM shortage_base GROUP BY package_ndc) f
      ON c.package_ndc = f.package_ndc
),
shortages_with_ndc AS (
    SELECT row_number() OVER (ORDER BY s.package_ndc, s.shortage_id) AS shortage_id,
           s.package_ndc,
           s.generic_name AS shortage_generic_name,
           s.company_name,
           CASE lower(strip_accents(s.status))
                WHEN 'current' THEN 'Current'
                WHEN 'to be discontinued' THEN 'To Be Discontinued'
                WHEN 'resolved' THEN 'Resolved'
                ELSE s.status END AS status,
           s.therapeutic_category,
           s.initial_posting_date,
           s.update_date,
           CASE WHEN regexp_full_match(s.initial_posting_date, '[0-9]{8}') THEN CAST(try_strptime(s.initial_posting_date, '%Y%m%d') AS DATE)
                WHEN regexp_full_match(s.initial_posting_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(s.initial_posting_date, '%m/%d/%Y') AS DATE)
           END AS initial_posting_date_dt,
           CASE WHEN regexp_full_match(s.update_date, '[0-9]{8}') THEN CAST(try_strptime(s.update_date, '%Y%m%d') AS DATE)
                WHEN regexp_full_match(s.update_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(s.update_date, '%m/%d/%Y') AS DATE)
           END AS update_date_dt,
           s.dosage_form AS shortage_dosage_form,
           s.reason,
           p.product_ndc,
           p.description AS package_description,
           p.marketing_start_date AS package_marketing_start_date,
           n.generic_name AS ndc_generic_name,
           n.labeler_name AS manufacturer,
           n.brand_name,
           n.finished,
           n.marketing_category,
           n.dosage_form AS ndc_dosage_form,
           n.route,
           n.product_type,
           n.application_number
    FROM raw_drug_shortages s
    LEFT JOIN raw_ndc_packaging p ON s.package_ndc = p.package_ndc
    LEFT JOIN raw_ndc n ON p.product_ndc = n.product_ndc
),
products_wide AS (
    SELECT record_no, product_ndc, generic_name, labeler_name, brand_name, finished, marketing_category,
           dosage_form, route, product_type, marketing_start_date, application_number,
           listing_expiration_date, marketing_end_date, pharm_class, dea_schedule
    FROM ndc_directory
),
packages_wide AS (
    SELECT record_no, CAST(position AS BIGINT) AS position, parent_product_ndc AS product_ndc, package_ndc,
           description, marketing_start_date, marketing_end_date
    FROM pkg_elements
    WHERE parent_product_ndc IS NOT NULL
),
shortages_wide AS (
    SELECT record_no, package_ndc, generic_name, company_name, status, presentation, therapeutic_category,
           initial_posting_date, update_date, contact_info, availability, shortage_reason, update_type,
           discontinued_date, change_date, resolved_note, dosage_form
    FROM shortage_notices
),
notebook_join AS (
    SELECT s.record_no AS notice_record_no, s.package_ndc, s.generic_name, s.company_name, s.status,
           s.therapeutic_category, s.dosage_form, s.initial_posting_date, s.update_date,
           p.product_ndc, p.description, p.record_no AS package_record_no, p.position AS package_position
    FROM shortages_wide s
    LEFT JOIN packages_wide p ON s.package_ndc = p.package_ndc
)
