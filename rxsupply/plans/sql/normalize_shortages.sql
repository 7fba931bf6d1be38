SELECT * FROM raw_drug_shortages
