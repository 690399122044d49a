-- In-stock named listings of each store's latest export, wildcard set and number.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY snapshot_date DESC, file_name DESC) AS rn
  FROM (SELECT DISTINCT store_id, snapshot_date, file_name FROM price_exports)
),
rows AS (SELECT p.* FROM price_exports p JOIN ranked r USING (store_id, snapshot_date, file_name) WHERE r.rn = 1)
SELECT store_id, file_name, row_seq, '*' AS set, regexp_replace(product_name, '^\s+|\s+$', '', 'g') AS title, '*' AS num
FROM rows
WHERE total_quantity > 0 AND regexp_replace(product_name, '^\s+|\s+$', '', 'g') <> ''
