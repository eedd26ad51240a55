-- Active dates per (user, browser) up to every date since the pair's first activity.
WITH act AS (
  SELECT DISTINCT e.user_id, COALESCE(d.browser_type, 'unknown') AS browser_type,
         (e.event_time AT TIME ZONE 'UTC')::DATE AS d
  FROM web_events e JOIN devices d ON e.device_id = d.device_id
  WHERE e.user_id IS NOT NULL
    AND (e.event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
),
days AS (
  SELECT user_id, browser_type,
         unnest(generate_series(MIN(d)::TIMESTAMP, TIMESTAMP '2023-03-31', INTERVAL 1 DAY))::DATE AS date
  FROM act GROUP BY user_id, browser_type
)
SELECT s.user_id, s.browser_type,
       (SELECT list(a.d ORDER BY a.d) FROM act a
         WHERE a.user_id = s.user_id AND a.browser_type = s.browser_type AND a.d <= s.date) AS dates_active,
       s.date
FROM days s
