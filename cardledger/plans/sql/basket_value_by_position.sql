-- First-snapshot quantities valued at each snapshot's prices, paired by file position.
WITH base_date AS (SELECT store_id, min(snapshot_date) AS d FROM price_exports GROUP BY store_id),
base AS (
  SELECT p.store_id, p.row_seq, p.total_quantity AS q
  FROM price_exports p JOIN base_date b ON p.store_id = b.store_id AND p.snapshot_date = b.d
),
files AS (SELECT DISTINCT store_id, snapshot_date FROM price_exports)
SELECT files.store_id, files.snapshot_date,
       CAST(coalesce(sum(base.q * p.market_price), 0) AS DECIMAL(30,4)) AS basket_value
FROM files
LEFT JOIN price_exports p ON p.store_id = files.store_id AND p.snapshot_date = files.snapshot_date
LEFT JOIN base ON base.store_id = p.store_id AND base.row_seq = p.row_seq
GROUP BY files.store_id, files.snapshot_date
