-- Listings without a special-art marker in the name (case-sensitive); unnamed rows dropped.
SELECT file_name, row_seq, store_id, sku_id, set_name, product_name, condition, market_price
FROM price_exports
WHERE product_name IS NOT NULL
  AND strpos(product_name, 'Borderless') = 0 AND strpos(product_name, 'Showcase') = 0
  AND strpos(product_name, 'Extended Art') = 0
