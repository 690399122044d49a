-- Each raw lot text of stock and sales with its lot number and occurrences.
WITH raw AS (SELECT lot FROM stock_rows UNION ALL SELECT lot FROM unit_ledger)
SELECT lot AS raw_lot, CASE WHEN lot IS NULL THEN 0 WHEN split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1) = '' THEN 0 WHEN lower(split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1)) = 'nan' THEN 0 ELSE TRY_CAST(split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1) AS INTEGER) END AS lot, CAST(count(*) AS BIGINT) AS occurrences FROM raw GROUP BY raw.lot
