-- Per store and card key: units demanded and units that found no stock (positions past the
-- key's serving stock are short).
WITH ps AS (SELECT DISTINCT * FROM pull_sheets),
last_row AS (SELECT file_name, max(row_seq) AS m FROM ps GROUP BY file_name),
lines AS (
  SELECT ps.*, CAST(trunc(TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS units
  FROM ps JOIN last_row USING (file_name) WHERE ps.row_seq < last_row.m
),
taken AS (
  SELECT *, CASE WHEN units >= 1 THEN units ELSE 0 END AS take FROM lines
),
ranged AS (
  SELECT *, sum(take) OVER (PARTITION BY store_id, product_name, set_name, condition
                            ORDER BY arrived_at, file_name, row_seq ROWS UNBOUNDED PRECEDING) AS hi
  FROM taken
),
stock AS (
  SELECT store_id, product_name, set_name, condition, sum(quantity) AS s
  FROM stock_rows WHERE quantity > 0 GROUP BY ALL
),
judged AS (
  SELECT r.*,
         CASE WHEN r.product_name IS NULL OR r.set_name IS NULL OR r.condition IS NULL THEN r.take
              ELSE r.take - greatest(0, least(r.hi, coalesce(st.s, 0)) - (r.hi - r.take)) END AS short
  FROM ranged r LEFT JOIN stock st
    ON r.store_id = st.store_id AND r.product_name = st.product_name AND r.set_name = st.set_name
   AND r.condition = st.condition
)
SELECT store_id, product_name, set_name, condition,
       CAST(sum(take) AS BIGINT) AS demanded_units, CAST(sum(short) AS BIGINT) AS shortfall_units,
       CAST(count(*) FILTER (WHERE short > 0) AS BIGINT) AS lines_short,
       min(arrived_at) FILTER (WHERE short > 0) AS first_short_at
FROM judged
GROUP BY store_id, product_name, set_name, condition
HAVING sum(short) > 0
