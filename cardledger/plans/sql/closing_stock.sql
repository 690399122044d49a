-- Stock left after serving all demand of each store and card key oldest stock first.
WITH ps AS (SELECT DISTINCT * FROM pull_sheets),
last_row AS (SELECT file_name, max(row_seq) AS m FROM ps GROUP BY file_name),
lines AS (
  SELECT ps.*, CAST(trunc(TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS units
  FROM ps JOIN last_row USING (file_name) WHERE ps.row_seq < last_row.m
),
demand AS (
  SELECT store_id, product_name, set_name, condition, sum(units) AS d
  FROM lines WHERE units >= 1 GROUP BY ALL
),
serving AS (
  SELECT s.*, sum(quantity) OVER (PARTITION BY store_id, product_name, set_name, condition
                                  ORDER BY batch_id, row_seq ROWS UNBOUNDED PRECEDING) AS hi
  FROM stock_rows s WHERE quantity > 0
),
drawn AS (
  SELECT s.store_id, s.batch_id, s.row_seq, s.product_name, s.set_name, s.condition, s.lot,
         CAST(CASE WHEN d.d IS NULL OR s.hi - s.quantity >= d.d THEN s.quantity
                   WHEN s.hi <= d.d THEN 0 ELSE s.hi - d.d END AS BIGINT) AS quantity
  FROM serving s LEFT JOIN demand d
    ON s.store_id = d.store_id AND s.product_name = d.product_name AND s.set_name = d.set_name
   AND s.condition = d.condition
)
SELECT store_id, batch_id, row_seq, product_name, set_name, condition, quantity, lot FROM drawn WHERE quantity <> 0
UNION ALL
SELECT store_id, batch_id, row_seq, product_name, set_name, condition, quantity, lot
FROM stock_rows WHERE quantity IS NULL OR quantity <= 0
