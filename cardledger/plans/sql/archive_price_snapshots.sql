-- The archive holds every pricing row once.
SELECT store_id, snapshot_date, file_name, row_seq, sku_id, product_name, set_name, condition, market_price, listing_price
FROM price_exports
