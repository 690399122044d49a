-- Listings of each store's latest file, priced by the mean market price of the last three files
-- that list the product. Amounts are whole numbers of 0.0001, divided with ties to even.
WITH latest AS (
  SELECT store_id, max((snapshot_date, file_name)) AS file FROM price_exports GROUP BY store_id
),
listed AS (
  SELECT store_id, sku_id, snapshot_date, file_name, arg_min(CAST(coalesce(market_price, -1) * 10000 AS BIGINT), row_seq) AS price
  FROM price_exports GROUP BY ALL
),
recent AS (
  SELECT * FROM listed
  QUALIFY row_number() OVER (PARTITION BY store_id, sku_id ORDER BY snapshot_date DESC, file_name DESC) <= 3
),
history AS (
  SELECT store_id, sku_id, count(*) AS n, CAST(sum(price) AS BIGINT) AS total FROM recent WHERE price >= 0 GROUP BY ALL
),
smoothed AS (
  SELECT p.*, coalesce(h.n, 0) AS n,
         CASE WHEN h.n IS NULL THEN 100
              ELSE total // n + CASE WHEN 2 * (total % n) > n OR (2 * (total % n) = n AND (total // n) % 2 = 1) THEN 1 ELSE 0 END
         END AS mean
  FROM price_exports p JOIN latest l ON p.store_id = l.store_id AND (p.snapshot_date, p.file_name) = l.file
  LEFT JOIN history h ON p.store_id = h.store_id AND p.sku_id = h.sku_id
),
priced AS (
  SELECT *, greatest(greatest(mean, CAST(coalesce(low_price, 0.01) * 10000 AS BIGINT)) + 600 - 100 * coalesce(total_quantity, 0), 100) AS amount
  FROM smoothed
)
SELECT store_id, file_name, row_seq, sku_id, market_price,
       CAST(mean / 10000 AS DECIMAL(12,4)) AS smoothed_price, CAST(n AS INTEGER) AS prices_used,
       CAST((amount // 100 + CASE WHEN amount % 100 > 50 OR (amount % 100 = 50 AND (amount // 100) % 2 = 1) THEN 1 ELSE 0 END) / 100 AS DECIMAL(18,2)) AS new_price
FROM priced
