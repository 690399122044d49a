-- Units, revenue and last sale per store and card key over the default period, manual entries left out.
WITH p AS (
  SELECT store_id, product_name, set_name, condition, channel, coalesce(CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE), CAST(try_strptime(sale_date, '%Y-%m-%d %H:%M:%S.%f') AS DATE), CAST(try_strptime(sale_date, '%-m/%-d/%Y') AS DATE)) AS sale_day, TRY_CAST(regexp_replace(price_each, '^[\s$]+|[\s$]+$', '', 'g') AS DECIMAL(12,4)) AS price FROM unit_ledger
)
SELECT store_id, product_name, set_name, condition, CAST(count(*) AS BIGINT) AS units,
       CAST(coalesce(sum(price), 0) AS DECIMAL(22,4)) AS revenue, max(sale_day) AS last_sale
FROM p WHERE sale_day > DATE '2022-11-13' AND CAST(sale_day AS TIMESTAMP) < TIMESTAMP '2027-01-01 00:00:00'
  AND channel <> 'manual'
GROUP BY store_id, product_name, set_name, condition
