-- Period revenue against intake market value per store and lot.
WITH p AS (SELECT store_id, coalesce(CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE), CAST(try_strptime(sale_date, '%Y-%m-%d %H:%M:%S.%f') AS DATE), CAST(try_strptime(sale_date, '%-m/%-d/%Y') AS DATE)) AS sale_day, TRY_CAST(regexp_replace(price_each, '^[\s$]+|[\s$]+$', '', 'g') AS DECIMAL(12,4)) AS price, CASE WHEN lot IS NULL THEN 0 WHEN split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1) = '' THEN 0 WHEN lower(split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1)) = 'nan' THEN 0 ELSE TRY_CAST(split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1) AS INTEGER) END AS lot FROM unit_ledger),
r AS (
  SELECT store_id, lot, CAST(round_even(coalesce(sum(price), 0), 2) AS DECIMAL(18,2)) AS revenue
  FROM p WHERE sale_day > DATE '2022-11-13' AND CAST(sale_day AS TIMESTAMP) < TIMESTAMP '2027-01-01 00:00:00'
  GROUP BY store_id, lot
),
i AS (
  SELECT store_id, lot, CAST(coalesce(sum(add_quantity * market_price), 0) AS DECIMAL(30,4)) AS v
  FROM intake_rows GROUP BY store_id, lot
)
SELECT coalesce(r.store_id, i.store_id) AS store_id, coalesce(r.lot, i.lot) AS lot,
       CAST(coalesce(r.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(i.v, 0) AS DECIMAL(30,4)) AS intake_value,
       CASE WHEN coalesce(i.v, 0) = 0 THEN NULL ELSE CAST(coalesce(r.revenue, 0) AS DOUBLE) / CAST(i.v AS DOUBLE) END AS ratio
FROM r FULL OUTER JOIN i ON r.store_id = i.store_id AND r.lot = i.lot
