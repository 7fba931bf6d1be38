SELECT 'raw_ndc' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE (k IS NULL OR k = '' OR lower(k) = 'nan')) AS rows_bad_key,
       count(*) FILTER (WHERE NOT (k IS NULL OR k = '' OR lower(k) = 'nan')) - count(DISTINCT CASE WHEN NOT (k IS NULL OR k = '' OR lower(k) = 'nan') THEN k END) AS rows_repeated_key,
       count(DISTINCT CASE WHEN NOT (k IS NULL OR k = '' OR lower(k) = 'nan') THEN k END) AS rows_after
FROM nd_keyed
UNION ALL
SELECT 'raw_ndc_packaging', count(*), count(*) FILTER (WHERE (k IS NULL OR k = '' OR lower(k) = 'nan')),
       count(*) FILTER (WHERE NOT (k IS NULL OR k = '' OR lower(k) = 'nan')) - count(DISTINCT CASE WHEN NOT (k IS NULL OR k = '' OR lower(k) = 'nan') THEN k END),
       count(DISTINCT CASE WHEN NOT (k IS NULL OR k = '' OR lower(k) = 'nan') THEN k END)
FROM pkg_keyed
UNION ALL
SELECT 'raw_drug_shortages', count(*), count(*) FILTER (WHERE (k IS NULL OR k = '' OR lower(k) = 'nan')), 0, count(*) FILTER (WHERE NOT (k IS NULL OR k = '' OR lower(k) = 'nan'))
FROM sn_keyed
