-- Per pull sheet: joined price rows under 0.10 and their units.
WITH ps AS (SELECT DISTINCT * FROM pull_sheets),
last_row AS (SELECT file_name, max(row_seq) AS m FROM ps GROUP BY file_name),
lines AS (
  SELECT ps.*, CAST(trunc(TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS units
  FROM ps JOIN last_row USING (file_name) WHERE ps.row_seq < last_row.m
),
files AS (SELECT store_id, snapshot_date, max(file_name) AS price_file FROM price_exports GROUP BY ALL),
day_file AS (
  SELECT l.file_name, l.row_seq, arg_max(f.price_file, f.snapshot_date) AS price_file
  FROM lines l JOIN files f ON f.store_id = l.store_id AND f.snapshot_date <= CAST(l.arrived_at AS DATE)
  GROUP BY ALL
),
joined AS (
  SELECT l.file_name, l.store_id, l.units, p.market_price
  FROM lines l
  JOIN day_file df ON df.file_name = l.file_name AND df.row_seq = l.row_seq
  JOIN price_exports p ON p.file_name = df.price_file
   AND p.product_name IS NOT DISTINCT FROM l.product_name
   AND p.set_name IS NOT DISTINCT FROM l.set_name
   AND p.condition IS NOT DISTINCT FROM l.condition
)
SELECT file_name, any_value(store_id) AS store_id,
       CAST(count(*) FILTER (WHERE market_price < 0.10) AS BIGINT) AS bulk_lines,
       CAST(coalesce(sum(units) FILTER (WHERE market_price < 0.10), 0) AS BIGINT) AS bulk_units
FROM joined GROUP BY file_name
