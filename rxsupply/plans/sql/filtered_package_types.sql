SELECT package_type, count(*) AS shortage_count
FROM (SELECT CASE WHEN contains(lower(package_description), 'bottle') THEN 'Bottle' WHEN contains(lower(package_description), 'vial') THEN 'Vial' WHEN contains(lower(package_description), 'blister') THEN 'Blister' WHEN contains(lower(package_description), 'carton') THEN 'Carton' ELSE 'Other' END AS package_type FROM shortages_with_ndc
      WHERE status = 'Current' AND package_description IS NOT NULL)
GROUP BY package_type
