-- Run log with whole days since the store's previous run (0 becomes 3), orders per day
-- rounded half to even with integer arithmetic, weekday and the constant policy labels.
WITH r AS (
  SELECT *, try_strptime(run_ts, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%-m/%-d/%Y %-I:%M:%S %p', '%-m/%-d/%Y']) AS run_time
  FROM run_log
),
g AS (
  SELECT *, CAST(floor((epoch(run_time) - epoch(lag(run_time) OVER (PARTITION BY store_id ORDER BY run_time, run_id))) / 86400) AS BIGINT) AS gap
  FROM r
),
d AS (SELECT *, CASE WHEN gap = 0 THEN 3 ELSE gap END AS days FROM g),
q AS (
  SELECT *, (orders * 100) // days AS q0, (orders * 100) % days AS rem FROM d
)
SELECT run_id, store_id, run_time, orders, days,
       CAST(CAST(CASE WHEN 2 * rem > days THEN q0 + 1 WHEN 2 * rem = days AND q0 % 2 = 1 THEN q0 + 1 ELSE q0 END AS DECIMAL(18,2)) * 0.01 AS DECIMAL(18,2)) AS orders_per_day,
       dayname(run_time) AS weekday,
       CAST(0.02 AS DECIMAL(12,4)) AS policy_min, CAST(0.97 AS DECIMAL(12,4)) AS policy_percent,
       CAST(0.02 AS DECIMAL(12,4)) AS policy_minus
FROM q
