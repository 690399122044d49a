-- Positive stock per store and set valued at the first row of its key in the store's latest file.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY snapshot_date DESC, file_name DESC) AS rn
  FROM (SELECT DISTINCT store_id, snapshot_date, file_name FROM price_exports)
),
latest AS (SELECT p.* FROM price_exports p JOIN ranked r USING (store_id, snapshot_date, file_name) WHERE r.rn = 1),
first_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_name, set_name, condition ORDER BY row_seq) AS k
    FROM latest) WHERE k = 1
)
SELECT s.store_id, s.set_name, CAST(sum(s.quantity) AS BIGINT) AS units,
       CAST(coalesce(sum(s.quantity * f.market_price), 0) AS DECIMAL(30,4)) AS value,
       CAST(coalesce(sum(s.quantity) FILTER (WHERE f.market_price IS NULL), 0) AS BIGINT) AS unpriced_units
FROM stock_rows s
LEFT JOIN first_rows f ON f.store_id = s.store_id AND f.product_name = s.product_name
 AND f.set_name = s.set_name AND f.condition = s.condition
WHERE s.quantity > 0
GROUP BY s.store_id, s.set_name
