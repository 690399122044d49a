-- Skus present in exactly one of two consecutive snapshots of a store.
WITH files AS (
  SELECT store_id, snapshot_date,
         lag(snapshot_date) OVER (PARTITION BY store_id ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT store_id, snapshot_date FROM price_exports)
),
listed AS (SELECT DISTINCT store_id, snapshot_date, sku_id FROM price_exports),
pairs AS (SELECT * FROM files WHERE prev_date IS NOT NULL)
SELECT p.store_id, p.snapshot_date, cur.sku_id, 'added' AS change, p.prev_date
FROM pairs p JOIN listed cur ON cur.store_id = p.store_id AND cur.snapshot_date = p.snapshot_date
WHERE NOT EXISTS (SELECT 1 FROM listed o WHERE o.store_id = p.store_id AND o.snapshot_date = p.prev_date AND o.sku_id = cur.sku_id)
UNION ALL
SELECT p.store_id, p.snapshot_date, old.sku_id, 'removed' AS change, p.prev_date
FROM pairs p JOIN listed old ON old.store_id = p.store_id AND old.snapshot_date = p.prev_date
WHERE NOT EXISTS (SELECT 1 FROM listed n WHERE n.store_id = p.store_id AND n.snapshot_date = p.snapshot_date AND n.sku_id = old.sku_id)
