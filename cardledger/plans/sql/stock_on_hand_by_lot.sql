-- Positive stock per store and normalised lot.
SELECT store_id, CASE WHEN lot IS NULL THEN 0 WHEN split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1) = '' THEN 0 WHEN lower(split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1)) = 'nan' THEN 0 ELSE TRY_CAST(split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1) AS INTEGER) END AS lot, CAST(sum(quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (product_name, set_name, condition)) AS BIGINT) AS card_keys
FROM stock_rows WHERE quantity > 0 GROUP BY store_id, CASE WHEN lot IS NULL THEN 0 WHEN split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1) = '' THEN 0 WHEN lower(split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1)) = 'nan' THEN 0 ELSE TRY_CAST(split_part(replace(regexp_replace(lot, '^\s+|\s+$', '', 'g'), '\', ''), '.', 1) AS INTEGER) END
