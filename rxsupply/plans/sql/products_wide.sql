SELECT * FROM products_wide
