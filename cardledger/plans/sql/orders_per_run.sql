-- Distinct orders and rows of each run's shipping export.
SELECT run_id, any_value(store_id) AS store_id, CAST(count(DISTINCT order_no) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM ship_exports) GROUP BY run_id
