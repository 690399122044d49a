-- Each ledger entry's own price or, where it has none, that of its card's listing on the day of sale.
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
filled AS (
  SELECT s.*, CASE WHEN s.price IS NULL AND s.channel <> 'manual' THEN l.listing_price END AS listed
  FROM sales s
  LEFT JOIN day_files d ON d.store_id = s.store_id AND d.sale_day = s.sale_day
  LEFT JOIN listings l ON l.file_name = d.price_file AND l.product_name = s.product_name
       AND l.set_name = s.set_name AND l.condition = s.condition
)
SELECT entry_id, store_id, sale_day, CAST(coalesce(price, listed) AS DECIMAL(12,4)) AS price,
       CASE WHEN price IS NOT NULL THEN 'ledger' WHEN listed IS NOT NULL THEN 'listing' ELSE 'none' END AS origin
FROM filled
