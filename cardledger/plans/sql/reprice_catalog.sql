-- Latest file per store by (snapshot_date, file_name); missing prices filled with 0.01 and
-- repriced at max(base + 0.06 - 0.01 * qty, 0.01), half-even to cents.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY snapshot_date DESC, file_name DESC) AS rn
  FROM (SELECT DISTINCT store_id, snapshot_date, file_name FROM price_exports)
),
rows AS (SELECT p.* FROM price_exports p JOIN ranked r USING (store_id, snapshot_date, file_name) WHERE r.rn = 1),
filled AS (
  SELECT *, market_price IS NULL AND low_price IS NULL AS price_missing,
         coalesce(market_price, 0.01) AS m, coalesce(low_price, 0.01) AS l,
         coalesce(direct_low, 0.01) AS dl, coalesce(total_quantity, 0) AS q
  FROM rows
)
SELECT store_id, file_name, row_seq, sku_id, product_name, set_name, condition,
       CAST(m AS DECIMAL(12,4)) AS market_price, CAST(l AS DECIMAL(12,4)) AS low_price,
       CAST(dl AS DECIMAL(12,4)) AS direct_low,
       CAST(round_even(CASE WHEN (CASE WHEN m >= l THEN m ELSE l END) + 0.06 - 0.01 * q < 0.01 THEN 0.01
                       ELSE (CASE WHEN m >= l THEN m ELSE l END) + 0.06 - 0.01 * q END, 2) AS DECIMAL(18,2)) AS new_price,
       price_missing
FROM filled
