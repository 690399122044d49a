-- Runs, orders and mean orders per day per store and weekday.
WITH r AS (
  SELECT *, try_strptime(run_ts, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%-m/%-d/%Y %-I:%M:%S %p', '%-m/%-d/%Y']) AS run_time
  FROM run_log
),
g AS (
  SELECT *, CAST(floor((epoch(run_time) - epoch(lag(run_time) OVER (PARTITION BY store_id ORDER BY run_time, run_id))) / 86400) AS BIGINT) AS gap
  FROM r
),
d AS (SELECT *, CASE WHEN gap = 0 THEN 3 ELSE gap END AS days FROM g),
q AS (SELECT *, (orders * 100) // days AS q0, (orders * 100) % days AS rem FROM d),
o AS (
  SELECT store_id, dayname(run_time) AS weekday, orders,
         CAST(CAST(CASE WHEN 2 * rem > days THEN q0 + 1 WHEN 2 * rem = days AND q0 % 2 = 1 THEN q0 + 1 ELSE q0 END AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)) AS opd
  FROM q
)
SELECT store_id, weekday, CAST(count(*) AS BIGINT) AS runs, CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders,
       avg(CAST(opd AS DOUBLE)) AS avg_orders_per_day
FROM o GROUP BY store_id, weekday
