-- Users per day and daily lifecycle state, from the growth definitions.
WITH act AS (
  SELECT DISTINCT user_id, (event_time AT TIME ZONE 'UTC')::DATE AS d
  FROM web_events
  WHERE user_id IS NOT NULL
    AND (event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
),
firsts AS (SELECT user_id, MIN(d) AS first_d FROM act GROUP BY user_id),
days AS (
  SELECT user_id, first_d,
         unnest(generate_series(first_d::TIMESTAMP, TIMESTAMP '2023-03-31', INTERVAL 1 DAY))::DATE AS date
  FROM firsts
),
g AS (
  SELECT s.user_id, s.first_d, s.date,
         (SELECT MAX(a.d) FROM act a WHERE a.user_id = s.user_id AND a.d < s.date) AS prev_d,
         EXISTS (SELECT 1 FROM act a WHERE a.user_id = s.user_id AND a.d = s.date) AS active
  FROM days s
),
states AS (
  SELECT *,
    CASE WHEN date = first_d THEN 'New'
         WHEN active AND date - prev_d = 1 THEN 'Retained'
         WHEN active THEN 'Resurrected'
         WHEN date - prev_d = 1 THEN 'Churned'
         ELSE 'Stale' END AS daily_active_state,
    CASE WHEN date = first_d THEN 'New'
         WHEN date - prev_d <= 7 THEN 'Retained'
         WHEN active THEN 'Resurrected'
         WHEN date - prev_d = 8 THEN 'Churned'
         ELSE 'Stale' END AS weekly_active_state
  FROM g
)
SELECT date, daily_active_state, COUNT(*)::BIGINT AS num_users
FROM states
GROUP BY date, daily_active_state
