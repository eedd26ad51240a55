-- Full-month arrays of daily hits and distinct logged-in visitors per (host, month).
WITH h AS (
  SELECT host, (event_time AT TIME ZONE 'UTC')::DATE AS d, COUNT(*) AS n, COUNT(DISTINCT user_id) AS v
  FROM web_events
  WHERE (event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
  GROUP BY 1, 2
),
hm AS (SELECT DISTINCT host, date_trunc('month', d)::DATE AS m FROM h)
SELECT hm.host, hm.m AS month_start,
       (SELECT list(COALESCE((SELECT h.n FROM h WHERE h.host = hm.host AND h.d = hm.m + k::INT), 0)::BIGINT ORDER BY k)
          FROM range(0, last_day(hm.m) - hm.m + 1) t(k)) AS hit_array,
       (SELECT list(COALESCE((SELECT h.v FROM h WHERE h.host = hm.host AND h.d = hm.m + k::INT), 0)::BIGINT ORDER BY k)
          FROM range(0, last_day(hm.m) - hm.m + 1) t(k)) AS unique_visitors
FROM hm
