-- Income of each lot in the default period: ledger entries and cash entries of zero or more.
WITH raw AS (SELECT *, split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1) AS text FROM unit_ledger),
income AS (
  SELECT store_id, CASE WHEN lot IS NULL OR lower(text) IN ('', 'nan') THEN 0 ELSE TRY_CAST(text AS INTEGER) END AS lot,
         coalesce(CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE), CAST(try_strptime(sale_date, '%Y-%m-%d %H:%M:%S.%f') AS DATE), CAST(try_strptime(sale_date, '%-m/%-d/%Y') AS DATE)) AS day,
         TRY_CAST(regexp_replace(price_each, '^[\s$]+|[\s$]+$', '', 'g') AS DECIMAL(12,4)) AS price, channel = 'manual' AS manual
  FROM raw
  UNION ALL
  SELECT store_id, coalesce(lot, 0), CAST(try_strptime(entry_date, '%Y-%m-%d') AS DATE),
         TRY_CAST(regexp_replace(amount, '^[\s$]+|[\s$]+$', '', 'g') AS DECIMAL(12,4)), true
  FROM cash_entries WHERE TRY_CAST(regexp_replace(amount, '^[\s$]+|[\s$]+$', '', 'g') AS DECIMAL(12,4)) >= 0
)
SELECT store_id, lot,
       CAST(round_even(coalesce(sum(price) FILTER (NOT manual), 0), 2) AS DECIMAL(18,2)) AS unit_sales,
       CAST(round_even(coalesce(sum(price) FILTER (manual), 0), 2) AS DECIMAL(18,2)) AS manual_income,
       CAST(round_even(coalesce(sum(price), 0), 2) AS DECIMAL(18,2)) AS revenue
FROM income WHERE day > DATE '2022-11-13' AND CAST(day AS TIMESTAMP) < TIMESTAMP '2027-01-01 00:00:00'
GROUP BY store_id, lot
