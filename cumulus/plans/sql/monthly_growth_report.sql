-- Users of each month told apart by the months in which they came before.
WITH act AS (
  SELECT DISTINCT user_id, (event_time AT TIME ZONE 'UTC')::DATE AS d
  FROM web_events
  WHERE user_id IS NOT NULL AND (event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
),
m AS (SELECT user_id, date_trunc('month', d)::DATE AS m, COUNT(*) AS days FROM act GROUP BY ALL),
months AS (SELECT unnest([DATE '2023-01-01', DATE '2023-02-01', DATE '2023-03-01']) AS mon),
t AS (
  SELECT mon,
    (SELECT COUNT(*) FROM m WHERE m = mon) AS active,
    (SELECT COUNT(*) FROM m WHERE m = mon AND NOT EXISTS (SELECT 1 FROM m o WHERE o.user_id = m.user_id AND o.m < mon)) AS fresh,
    (SELECT COUNT(*) FROM m WHERE m = mon AND EXISTS (SELECT 1 FROM m o WHERE o.user_id = m.user_id AND o.m = mon - INTERVAL 1 MONTH)) AS kept,
    (SELECT COUNT(*) FROM m WHERE m = mon - INTERVAL 1 MONTH) AS previous,
    COALESCE((SELECT SUM(days) FROM m WHERE m = mon), 0) / day(last_day(mon)) AS daily
  FROM months
)
SELECT mon AS month_start, active AS active_users, fresh AS new_users, kept AS retained_users, active - fresh - kept AS resurrected_users,
       previous - kept AS churned_users, daily::DOUBLE AS avg_daily_active_users, (daily / NULLIF(active, 0))::DOUBLE AS stickiness
FROM t
