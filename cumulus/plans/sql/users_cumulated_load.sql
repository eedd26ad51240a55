-- Each user's ascending distinct active dates up to every date since first activity.
WITH act AS (
  SELECT DISTINCT user_id, (event_time AT TIME ZONE 'UTC')::DATE AS d
  FROM web_events
  WHERE user_id IS NOT NULL
    AND (event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
),
days AS (
  SELECT user_id, unnest(generate_series(MIN(d)::TIMESTAMP, TIMESTAMP '2023-03-31', INTERVAL 1 DAY))::DATE AS date
  FROM act GROUP BY user_id
)
SELECT s.user_id,
       (SELECT list(a.d ORDER BY a.d) FROM act a WHERE a.user_id = s.user_id AND a.d <= s.date) AS dates_active,
       s.date
FROM days s
