SELECT * FROM raw_ndc
