-- The current price table, as the batch upsert gives it.
SELECT store_id, sku_id, last_seen, market_price, listing_price, listed_now FROM (
WITH first_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, sku_id ORDER BY row_seq) AS rn FROM price_exports
  ) WHERE rn = 1
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, sku_id ORDER BY snapshot_date DESC) AS k FROM first_rows
  ) WHERE k = 1
),
newest AS (SELECT store_id, max(snapshot_date) AS d FROM price_exports GROUP BY store_id)
SELECT l.store_id, l.sku_id, l.snapshot_date AS last_seen, l.product_name, l.market_price, l.low_price,
       l.listing_price, l.snapshot_date = n.d AS listed_now
FROM latest l JOIN newest n USING (store_id)
) AS batch_result
