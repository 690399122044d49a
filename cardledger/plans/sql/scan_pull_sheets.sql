-- Clean demand lines: trailer dropped, repeats once, units parsed, release time parsed.
WITH ps AS (SELECT DISTINCT * FROM pull_sheets),
last_row AS (SELECT file_name, max(row_seq) AS m FROM ps GROUP BY file_name)
SELECT file_name, row_seq, store_id, run_id, account, channel, arrived_at, product_name, set_name,
       condition, product_line, number, rarity,
       CAST(trunc(TRY_CAST(regexp_replace(quantity, '^\s+|\s+$', '', 'g') AS DECIMAL(38,10))) AS BIGINT) AS units,
       try_strptime(released_at, '%-m/%-d/%Y %-I:%M:%S %p') AS released_at
FROM ps JOIN last_row USING (file_name) WHERE ps.row_seq < last_row.m
