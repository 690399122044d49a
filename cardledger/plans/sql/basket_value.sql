-- First-snapshot quantities valued at each snapshot's prices, paired by sku_id.
WITH first_rows AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, sku_id ORDER BY row_seq) AS rn FROM price_exports
  ) WHERE rn = 1
),
base_date AS (SELECT store_id, min(snapshot_date) AS d FROM price_exports GROUP BY store_id),
base AS (
  SELECT f.store_id, f.sku_id, f.total_quantity AS q
  FROM first_rows f JOIN base_date b ON f.store_id = b.store_id AND f.snapshot_date = b.d
  WHERE f.total_quantity IS NOT NULL
),
files AS (SELECT DISTINCT store_id, snapshot_date FROM price_exports)
SELECT files.store_id, files.snapshot_date,
       CAST(coalesce(sum(base.q * f.market_price), 0) AS DECIMAL(30,4)) AS basket_value,
       CAST(count(base.q * f.market_price) AS BIGINT) AS paired_skus
FROM files
LEFT JOIN first_rows f ON f.store_id = files.store_id AND f.snapshot_date = files.snapshot_date
LEFT JOIN base ON base.store_id = f.store_id AND base.sku_id = f.sku_id
GROUP BY files.store_id, files.snapshot_date
