-- Stock whose card key equals no listing, with the listings that differ in case and white space only.
WITH listings AS (
  SELECT DISTINCT product_name, set_name, condition,
         lower(trim(regexp_replace(product_name, '\s+', ' ', 'g'))) AS p,
         lower(trim(regexp_replace(set_name, '\s+', ' ', 'g'))) AS s,
         lower(trim(regexp_replace(condition, '\s+', ' ', 'g'))) AS c
  FROM price_exports
),
unlisted AS (
  SELECT * FROM stock_rows r
  WHERE quantity > 0 AND NOT EXISTS (
    SELECT 1 FROM listings l
    WHERE l.product_name = r.product_name AND l.set_name = r.set_name AND l.condition = r.condition)
)
SELECT u.batch_id, u.row_seq, u.store_id, u.product_name, u.set_name, u.condition, u.quantity,
       count(l.p) AS candidates,
       CASE WHEN count(l.p) = 1 THEN min(l.product_name) END AS listed_name,
       CASE WHEN count(l.p) = 1 THEN min(l.set_name) END AS listed_set,
       CASE WHEN count(l.p) = 1 THEN min(l.condition) END AS listed_condition
FROM unlisted u LEFT JOIN listings l
  ON l.p = lower(trim(regexp_replace(u.product_name, '\s+', ' ', 'g')))
 AND l.s = lower(trim(regexp_replace(u.set_name, '\s+', ' ', 'g')))
 AND l.c = lower(trim(regexp_replace(u.condition, '\s+', ' ', 'g')))
GROUP BY ALL
