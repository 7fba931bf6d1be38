SELECT * FROM raw_ndc_packaging
