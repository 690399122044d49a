-- Pick order of each pull sheet: sets by first appearance, then product name, then row.
WITH ps AS (SELECT DISTINCT * FROM pull_sheets),
last_row AS (SELECT file_name, max(row_seq) AS m FROM ps GROUP BY file_name),
lines AS (SELECT ps.* FROM ps JOIN last_row USING (file_name) WHERE ps.row_seq < last_row.m),
firsts AS (SELECT file_name, set_name, min(row_seq) AS first_row FROM lines GROUP BY file_name, set_name),
ranks AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY file_name ORDER BY first_row) - 1 AS INTEGER) AS set_rank FROM firsts)
SELECT l.file_name, l.row_seq,
       row_number() OVER (PARTITION BY l.file_name ORDER BY r.set_rank, l.product_name COLLATE "binary" NULLS FIRST, l.row_seq) AS position,
       r.set_rank, l.set_name, l.quantity, l.product_name, l.condition
FROM lines l JOIN ranks r ON r.file_name = l.file_name AND r.set_name IS NOT DISTINCT FROM l.set_name
