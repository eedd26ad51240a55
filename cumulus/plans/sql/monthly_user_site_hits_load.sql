-- Month-to-date hit arrays (NULL on idle days) for every day from a user's
-- first hit in a month to the month's end (or the load's last day).
WITH h AS (
  SELECT user_id, (event_time AT TIME ZONE 'UTC')::DATE AS d, COUNT(*) AS n
  FROM web_events
  WHERE user_id IS NOT NULL
    AND (event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
  GROUP BY 1, 2
),
um AS (
  SELECT user_id, date_trunc('month', d)::DATE AS m, MIN(d) AS first_d FROM h GROUP BY 1, 2
),
days AS (
  SELECT user_id, m, first_d,
         unnest(generate_series(first_d::TIMESTAMP, LEAST(last_day(m), DATE '2023-03-31')::TIMESTAMP, INTERVAL 1 DAY))::DATE AS dp
  FROM um
)
SELECT s.user_id,
       (SELECT list((SELECT h.n FROM h WHERE h.user_id = s.user_id AND h.d = s.m + k::INT) ORDER BY k)
          FROM range(0, s.dp - s.m + 1) t(k)) AS hit_array,
       s.m AS month_start, s.first_d AS first_found_date, s.dp AS date_partition
FROM days s
