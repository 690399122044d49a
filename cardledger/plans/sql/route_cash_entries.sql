-- Cash entries routed by the sign of their amount.
WITH p AS (SELECT *, TRY_CAST(regexp_replace(amount, '^[\s$]+|[\s$]+$', '', 'g') AS DECIMAL(12,4)) AS amount_value FROM cash_entries)
SELECT store_id, row_seq,
       CASE WHEN amount_value < 0 THEN 'costs' WHEN amount_value >= 0 THEN 'sales' ELSE 'rejected' END AS target,
       description, amount_value, CAST(try_strptime(entry_date, '%Y-%m-%d') AS DATE) AS entry_day,
       CASE WHEN amount_value >= 0 THEN lot END AS lot
FROM p
