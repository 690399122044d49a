-- Clean pull-sheet lines that cannot be fulfilled as written, with the first reason.
WITH ps AS (SELECT DISTINCT * FROM pull_sheets),
last_row AS (SELECT file_name, max(row_seq) AS m FROM ps GROUP BY file_name),
lines AS (
  SELECT ps.*, TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10)) AS q
  FROM ps JOIN last_row USING (file_name) WHERE ps.row_seq < last_row.m
),
judged AS (
  SELECT *, CASE WHEN product_name IS NULL OR regexp_replace(product_name, '^\s+|\s+$', '', 'g') = '' THEN 'no_product'
                 WHEN q IS NULL THEN 'bad_quantity'
                 WHEN q <> floor(q) THEN 'fraction'
                 WHEN q < 1 THEN 'not_positive' END AS reason
  FROM lines
)
SELECT file_name, row_seq, store_id, run_id, product_name, quantity AS raw_quantity, reason
FROM judged WHERE reason IS NOT NULL
