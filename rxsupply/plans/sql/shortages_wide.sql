SELECT * FROM shortages_wide
