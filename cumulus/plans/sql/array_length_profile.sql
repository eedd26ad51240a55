-- (user, month) rows with hits, by the month's length in days.
WITH um AS (
  SELECT DISTINCT user_id, date_trunc('month', (event_time AT TIME ZONE 'UTC')::DATE)::DATE AS m
  FROM web_events
  WHERE user_id IS NOT NULL
    AND (event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
)
SELECT (last_day(m) - m + 1)::INT AS array_length, COUNT(*)::BIGINT AS row_count
FROM um GROUP BY 1
