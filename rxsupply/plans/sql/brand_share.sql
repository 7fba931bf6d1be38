WITH c AS (SELECT CASE WHEN brand_name IS NOT NULL AND brand_name <> '' THEN 'Branded Drug' ELSE 'Generic/Unbranded' END AS drug_type FROM shortages_with_ndc WHERE status = 'Current'),
t AS (SELECT count(*) AS total FROM c),
x AS (SELECT drug_type, count(*) AS cnt FROM c GROUP BY drug_type)
SELECT d.drug_type, coalesce(x.cnt, 0) AS shortage_count,
       CASE WHEN t.total = 0 THEN 0.0 ELSE CASE WHEN (t.total) = 0 OR (t.total) IS NULL THEN NULL ELSE CAST(sign((coalesce(x.cnt, 0)) * 100) * ((2 * abs(((coalesce(x.cnt, 0)) * 100) * 10) + (t.total)) // (2 * (t.total))) AS DOUBLE) / 10 END END AS percentage
FROM (VALUES ('Branded Drug'), ('Generic/Unbranded')) AS d(drug_type)
LEFT JOIN x ON x.drug_type = d.drug_type CROSS JOIN t
