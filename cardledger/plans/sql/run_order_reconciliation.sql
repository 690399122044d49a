-- Logged against exported order counts per run.
WITH e AS (
  SELECT run_id, any_value(store_id) AS store_id, CAST(count(DISTINCT order_no) AS BIGINT) AS n
  FROM (SELECT DISTINCT * FROM ship_exports) GROUP BY run_id
)
SELECT coalesce(l.run_id, e.run_id) AS run_id, coalesce(l.store_id, e.store_id) AS store_id,
       l.orders AS logged_orders, coalesce(e.n, 0) AS exported_orders, coalesce(e.n, 0) - l.orders AS diff
FROM run_log l FULL OUTER JOIN e ON l.run_id = e.run_id
