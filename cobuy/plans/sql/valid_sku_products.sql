SELECT * FROM products WHERE sku IS NOT NULL AND sku <> '' AND strpos(sku, '-') = 0
