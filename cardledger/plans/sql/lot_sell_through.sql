-- Units received at intake against units sold in the default period, per store and lot.
WITH p AS (SELECT store_id, coalesce(CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE), CAST(try_strptime(sale_date, '%Y-%m-%d %H:%M:%S.%f') AS DATE), CAST(try_strptime(sale_date, '%-m/%-d/%Y') AS DATE)) AS sale_day, CASE WHEN lot IS NULL THEN 0 WHEN split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1) = '' THEN 0 WHEN lower(split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1)) = 'nan' THEN 0 ELSE TRY_CAST(split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1) AS INTEGER) END AS lot FROM unit_ledger),
s AS (
  SELECT store_id, lot, count(*) AS n FROM p
  WHERE sale_day > DATE '2022-11-13' AND CAST(sale_day AS TIMESTAMP) < TIMESTAMP '2027-01-01 00:00:00'
  GROUP BY store_id, lot
),
r AS (SELECT store_id, lot, coalesce(sum(add_quantity), 0) AS n FROM intake_rows GROUP BY store_id, lot)
SELECT coalesce(s.store_id, r.store_id) AS store_id, coalesce(s.lot, r.lot) AS lot,
       CAST(coalesce(r.n, 0) AS BIGINT) AS units_received, CAST(coalesce(s.n, 0) AS BIGINT) AS units_sold,
       CASE WHEN coalesce(r.n, 0) > 0 THEN CAST(coalesce(s.n, 0) AS DOUBLE) / CAST(r.n AS DOUBLE) END AS sell_through
FROM s FULL OUTER JOIN r ON s.store_id = r.store_id AND s.lot = r.lot
