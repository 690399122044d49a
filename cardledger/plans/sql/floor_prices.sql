-- Market price floored at ten cents; a missing price is the floor.
SELECT file_name, row_seq, store_id, sku_id, market_price,
       CAST(CASE WHEN market_price IS NULL OR market_price < 0.10 THEN 0.10 ELSE market_price END AS DECIMAL(12,4)) AS floor_price
FROM price_exports
