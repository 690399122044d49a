-- Units and market value received per store and lot.
SELECT store_id, lot, CAST(count(DISTINCT batch_id) AS BIGINT) AS batches,
       CAST(coalesce(sum(add_quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(add_quantity * market_price), 0) AS DECIMAL(30,4)) AS market_value,
       CAST(coalesce(sum(add_quantity) FILTER (WHERE market_price IS NULL), 0) AS BIGINT) AS unpriced_units
FROM intake_rows GROUP BY store_id, lot
