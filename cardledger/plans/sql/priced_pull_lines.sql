-- Each clean pull-sheet line with the first matching row of the store's current price file.
WITH ps AS (SELECT DISTINCT * FROM pull_sheets),
last_row AS (SELECT file_name, max(row_seq) AS m FROM ps GROUP BY file_name),
lines AS (SELECT ps.* FROM ps JOIN last_row USING (file_name) WHERE ps.row_seq < last_row.m),
files AS (SELECT store_id, snapshot_date, max(file_name) AS price_file FROM price_exports GROUP BY ALL),
day_file AS (
  SELECT l.file_name, l.row_seq, arg_max(f.price_file, f.snapshot_date) AS price_file, max(f.snapshot_date) AS snapshot_date
  FROM lines l JOIN files f ON f.store_id = l.store_id AND f.snapshot_date <= CAST(l.arrived_at AS DATE)
  GROUP BY ALL
),
first_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, product_name, set_name, condition ORDER BY row_seq) AS rn
    FROM price_exports) WHERE rn = 1
)
SELECT l.file_name, l.row_seq, l.store_id, l.product_name, l.set_name, l.condition,
       df.snapshot_date, fr.sku_id, fr.listing_price, fr.market_price
FROM lines l
LEFT JOIN day_file df ON df.file_name = l.file_name AND df.row_seq = l.row_seq
LEFT JOIN first_rows fr ON fr.file_name = df.price_file
     AND fr.product_name IS NOT DISTINCT FROM l.product_name
     AND fr.set_name IS NOT DISTINCT FROM l.set_name
     AND fr.condition IS NOT DISTINCT FROM l.condition
