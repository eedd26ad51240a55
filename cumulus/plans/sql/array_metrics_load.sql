-- Full-month arrays of daily logged-in hits per (user, month), 0 on idle days.
WITH h AS (
  SELECT user_id, (event_time AT TIME ZONE 'UTC')::DATE AS d, COUNT(*) AS n
  FROM web_events
  WHERE user_id IS NOT NULL
    AND (event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
  GROUP BY 1, 2
),
um AS (SELECT DISTINCT user_id, date_trunc('month', d)::DATE AS m FROM h)
SELECT um.user_id, um.m AS month_start, 'site_hits' AS metric_name,
       (SELECT list(COALESCE((SELECT h.n FROM h WHERE h.user_id = um.user_id AND h.d = um.m + k::INT), 0)::FLOAT ORDER BY k)
          FROM range(0, last_day(um.m) - um.m + 1) t(k)) AS metric_array
FROM um
