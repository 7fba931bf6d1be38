SELECT administration_route, count(*) AS shortage_count
FROM (SELECT CASE WHEN contains(lower(route), 'oral') THEN 'Oral' WHEN contains(lower(route), 'intravenous') OR contains(lower(route), 'iv') THEN 'Intravenous' WHEN contains(lower(route), 'injection') THEN 'Injection' WHEN contains(lower(route), 'topical') THEN 'Topical' WHEN contains(lower(route), 'inhalation') THEN 'Inhalation' ELSE 'Other' END AS administration_route FROM shortages_with_ndc WHERE status = 'Current' AND route IS NOT NULL)
GROUP BY administration_route ORDER BY shortage_count DESC, administration_route LIMIT 10
