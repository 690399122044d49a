-- Per clean pull-sheet line: stock rows, units and sets of its store with the same name.
WITH ps AS (SELECT DISTINCT * FROM pull_sheets),
last_row AS (SELECT file_name, max(row_seq) AS m FROM ps GROUP BY file_name),
lines AS (SELECT ps.* FROM ps JOIN last_row USING (file_name) WHERE ps.row_seq < last_row.m)
SELECT l.file_name, l.row_seq, l.store_id, l.product_name,
       CAST(count(s.store_id) AS BIGINT) AS matching_rows,
       CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS matching_units,
       CAST(count(DISTINCT s.set_name) AS BIGINT) AS matching_sets
FROM lines l LEFT JOIN stock_rows s
  ON s.store_id = l.store_id AND s.product_name IS NOT DISTINCT FROM l.product_name
GROUP BY l.file_name, l.row_seq, l.store_id, l.product_name
