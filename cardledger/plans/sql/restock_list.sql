-- Cards of which more units were sold in the 180 days before 2027 than are left.
WITH sales AS (
  SELECT store_id, product_name, set_name, condition,
         coalesce(CAST(try_strptime(sale_date, '%Y-%m-%d') AS DATE), CAST(try_strptime(sale_date, '%Y-%m-%d %H:%M:%S.%f') AS DATE), CAST(try_strptime(sale_date, '%-m/%-d/%Y') AS DATE)) AS day
  FROM unit_ledger WHERE channel <> 'manual'
),
sold AS (
  SELECT store_id, product_name, set_name, condition, count(*) AS units_sold, max(day) AS last_sale
  FROM sales WHERE day BETWEEN DATE '2027-01-01' - 180 AND DATE '2026-12-31' GROUP BY ALL
),
held AS (
  SELECT store_id, product_name, set_name, condition, sum(quantity) AS units
  FROM stock_rows WHERE quantity > 0 GROUP BY ALL
)
SELECT s.store_id, s.product_name, s.set_name, s.condition, s.units_sold,
       CAST(coalesce(h.units, 0) AS BIGINT) AS units_on_hand,
       CAST(s.units_sold - coalesce(h.units, 0) AS BIGINT) AS units_to_buy, s.last_sale
FROM sold s LEFT JOIN held h ON s.store_id = h.store_id AND s.product_name = h.product_name
  AND s.set_name = h.set_name AND s.condition = h.condition
WHERE s.units_sold > coalesce(h.units, 0)
