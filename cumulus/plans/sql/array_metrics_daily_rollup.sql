-- One row per day of every month with hits: that day's logged-in hit count.
WITH h AS (
  SELECT (event_time AT TIME ZONE 'UTC')::DATE AS d
  FROM web_events
  WHERE user_id IS NOT NULL
    AND (event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
),
months AS (SELECT DISTINCT date_trunc('month', d)::DATE AS m FROM h),
days AS (
  SELECT unnest(generate_series(m::TIMESTAMP, m::TIMESTAMP + INTERVAL 1 MONTH - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS date
  FROM months
)
SELECT 'site_hits' AS metric_name, days.date, COUNT(h.d)::DOUBLE AS value
FROM days LEFT JOIN h ON h.d = days.date
GROUP BY 1, 2
