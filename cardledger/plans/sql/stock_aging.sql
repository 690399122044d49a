-- Units on hand by lot and age in whole days at the start of 2027.
WITH raw AS (SELECT *, split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1) AS text FROM stock_rows WHERE quantity > 0),
aged AS (
  SELECT raw.store_id, CASE WHEN lot IS NULL OR lower(text) IN ('', 'nan') THEN 0 ELSE TRY_CAST(text AS INTEGER) END AS lot, quantity,
         floor(epoch(TIMESTAMP '2027-01-01 00:00:00' - r.received_at) / 86400) AS days,
         r.received_at <= TIMESTAMP '2027-01-01 00:00:00' AS known
  FROM raw LEFT JOIN stock_receipts r USING (batch_id)
)
SELECT store_id, lot,
       CASE WHEN known IS NOT TRUE THEN 'unknown' WHEN days <= 30 THEN '0-30' WHEN days <= 90 THEN '31-90'
            WHEN days <= 180 THEN '91-180' WHEN days <= 365 THEN '181-365' ELSE '366+' END AS age_bucket,
       CAST(sum(quantity) AS BIGINT) AS units
FROM aged GROUP BY ALL
