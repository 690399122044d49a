-- Intake rows listed at 0.20 or more, or unpriced.
SELECT batch_id, row_seq, store_id, sku_id, product_name, listing_price
FROM intake_rows WHERE listing_price IS NULL OR listing_price >= 0.20
