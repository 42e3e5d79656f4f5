SELECT l.*, p.businesskey, p.producthash AS item
FROM pos_lines l
JOIN products p
  ON regexp_matches(l.prod_num, '^[+-]?[0-9]+$')
 AND regexp_matches(p.sku, '^[+-]?[0-9]+$')
 AND TRY_CAST(l.prod_num AS BIGINT) = TRY_CAST(p.sku AS BIGINT)
