-- Sets of each pull sheet ranked by the row where they first appear.
WITH ps AS (SELECT DISTINCT * FROM pull_sheets),
last_row AS (SELECT file_name, max(row_seq) AS m FROM ps GROUP BY file_name),
lines AS (SELECT ps.* FROM ps JOIN last_row USING (file_name) WHERE ps.row_seq < last_row.m),
firsts AS (SELECT file_name, set_name, min(row_seq) AS first_row, CAST(count(*) AS BIGINT) AS lines FROM lines GROUP BY file_name, set_name)
SELECT file_name, set_name, first_row,
       CAST(dense_rank() OVER (PARTITION BY file_name ORDER BY first_row) - 1 AS INTEGER) AS set_rank, lines
FROM firsts
