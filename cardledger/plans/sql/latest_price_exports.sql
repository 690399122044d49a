-- Rows of each store's greatest-named file among those named 'pricing_...'.
WITH named AS (SELECT * FROM price_exports WHERE starts_with(file_name, 'pricing_')),
pick AS (SELECT store_id, max(file_name) AS file_name FROM named GROUP BY store_id)
SELECT n.store_id, n.file_name, n.row_seq, n.snapshot_date, n.sku_id, n.product_name, n.set_name,
       n.condition, n.market_price, n.low_price, n.listing_price, n.total_quantity
FROM named n JOIN pick USING (store_id, file_name)
