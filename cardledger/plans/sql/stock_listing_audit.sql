-- Units in stock against units that the store's latest file offers, where they differ.
WITH latest AS (
  SELECT store_id, max((snapshot_date, file_name)) AS file FROM price_exports GROUP BY store_id
),
offered AS (
  SELECT p.store_id, product_name, set_name, condition, sum(coalesce(total_quantity, 0)) AS units
  FROM price_exports p JOIN latest l ON p.store_id = l.store_id AND (p.snapshot_date, p.file_name) = l.file
  GROUP BY ALL
),
held AS (
  SELECT store_id, product_name, set_name, condition, sum(quantity) AS units
  FROM stock_rows WHERE quantity > 0 GROUP BY ALL
)
SELECT store_id, product_name, set_name, condition,
       CAST(coalesce(h.units, 0) AS BIGINT) AS stock_units,
       CAST(coalesce(o.units, 0) AS BIGINT) AS listed_units,
       CAST(coalesce(o.units, 0) - coalesce(h.units, 0) AS BIGINT) AS difference
FROM held h FULL JOIN offered o USING (store_id, product_name, set_name, condition)
WHERE coalesce(h.units, 0) <> coalesce(o.units, 0)
