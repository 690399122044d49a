-- Revenue and units per store and normalised lot over the default period.
WITH p AS (
  SELECT store_id, coalesce(CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE), CAST(try_strptime(sale_date, '%Y-%m-%d %H:%M:%S.%f') AS DATE), CAST(try_strptime(sale_date, '%-m/%-d/%Y') AS DATE)) AS sale_day, TRY_CAST(regexp_replace(price_each, '^[\s$]+|[\s$]+$', '', 'g') AS DECIMAL(12,4)) AS price, CASE WHEN lot IS NULL THEN 0 WHEN split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1) = '' THEN 0 WHEN lower(split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1)) = 'nan' THEN 0 ELSE TRY_CAST(split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1) AS INTEGER) END AS lot FROM unit_ledger
)
SELECT store_id, lot, CAST(round_even(coalesce(sum(price), 0), 2) AS DECIMAL(18,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS units
FROM p WHERE sale_day > DATE '2022-11-13' AND CAST(sale_day AS TIMESTAMP) < TIMESTAMP '2027-01-01 00:00:00'
GROUP BY store_id, lot
