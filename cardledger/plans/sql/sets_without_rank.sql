-- Sets used in clean pull-sheet lines or intake that the ranking lacks.
WITH ps AS (SELECT DISTINCT * FROM pull_sheets),
last_row AS (SELECT file_name, max(row_seq) AS m FROM ps GROUP BY file_name),
lines AS (SELECT ps.* FROM ps JOIN last_row USING (file_name) WHERE ps.row_seq < last_row.m),
p AS (SELECT set_name, count(*) AS n FROM lines WHERE set_name IS NOT NULL GROUP BY set_name),
i AS (SELECT set_name, count(*) AS n FROM intake_rows WHERE set_name IS NOT NULL GROUP BY set_name),
u AS (
  SELECT coalesce(p.set_name, i.set_name) AS set_name, CAST(coalesce(p.n, 0) AS BIGINT) AS pull_lines,
         CAST(coalesce(i.n, 0) AS BIGINT) AS intake_lines
  FROM p FULL OUTER JOIN i ON p.set_name = i.set_name
)
SELECT * FROM u WHERE set_name NOT IN (SELECT set_name FROM set_ranks)
