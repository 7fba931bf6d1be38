SELECT * FROM packages_wide
