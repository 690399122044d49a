-- Sales per store and month against the market price of their cards on the day of sale.
WITH sales AS (
  SELECT entry_id, store_id, channel, product_name, set_name, condition,
         coalesce(CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE), CAST(try_strptime(sale_date, '%Y-%m-%d %H:%M:%S.%f') AS DATE), CAST(try_strptime(sale_date, '%-m/%-d/%Y') AS DATE)) AS sale_day,
         TRY_CAST(regexp_replace(price_each, '^[\s$]+|[\s$]+$', '', 'g') AS DECIMAL(12,4)) AS price
  FROM unit_ledger
),
files AS (SELECT store_id, snapshot_date, max(file_name) AS price_file FROM price_exports GROUP BY ALL),
day_files AS (
  SELECT s.store_id, s.sale_day, arg_max(f.price_file, f.snapshot_date) AS price_file
  FROM (SELECT DISTINCT store_id, sale_day FROM sales) s JOIN files f ON f.store_id = s.store_id AND f.snapshot_date <= s.sale_day
  GROUP BY ALL
),
listings AS (
  SELECT * FROM price_exports
  QUALIFY row_number() OVER (PARTITION BY file_name, product_name, set_name, condition ORDER BY row_seq) = 1
),
priced AS (
  SELECT s.*, l.market_price
  FROM sales s
  LEFT JOIN day_files d ON d.store_id = s.store_id AND d.sale_day = s.sale_day
  LEFT JOIN listings l ON l.file_name = d.price_file AND l.product_name = s.product_name
       AND l.set_name = s.set_name AND l.condition = s.condition
  WHERE s.channel <> 'manual' AND s.sale_day IS NOT NULL AND s.price IS NOT NULL
),
months AS (
  SELECT store_id, CAST(date_trunc('month', sale_day) AS DATE) AS month, count(*) AS units, count(market_price) AS matched_units,
         CAST(coalesce(sum(price) FILTER (market_price IS NOT NULL), 0) AS DECIMAL(22,4)) AS sold_value,
         CAST(coalesce(sum(market_price), 0) AS DECIMAL(22,4)) AS market_value
  FROM priced GROUP BY ALL
)
SELECT *, CASE WHEN market_value <> 0 THEN CAST(sold_value AS DOUBLE) / CAST(market_value AS DOUBLE) END AS ratio FROM months
