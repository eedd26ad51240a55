-- Distinct visitors per host in the 1, 7 and 32 days up to every date since the host's first hit.
WITH v AS (
  SELECT DISTINCT host, user_id, (event_time AT TIME ZONE 'UTC')::DATE AS d
  FROM web_events
  WHERE (event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
),
days AS (
  SELECT host, unnest(generate_series(MIN(d)::TIMESTAMP, TIMESTAMP '2023-03-31', INTERVAL 1 DAY))::DATE AS date
  FROM v GROUP BY host
)
SELECT days.host, days.date,
       COUNT(DISTINCT CASE WHEN v.d = days.date THEN v.user_id END) AS daily_visitors,
       COUNT(DISTINCT CASE WHEN v.d >= days.date - 6 THEN v.user_id END) AS weekly_visitors,
       COUNT(DISTINCT v.user_id) AS monthly_visitors
FROM days LEFT JOIN v ON v.host = days.host AND v.d BETWEEN days.date - 31 AND days.date
GROUP BY days.host, days.date
