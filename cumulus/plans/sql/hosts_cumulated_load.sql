-- Each host's ascending distinct active dates up to every date since its first hit.
WITH act AS (
  SELECT DISTINCT host, (event_time AT TIME ZONE 'UTC')::DATE AS d
  FROM web_events
  WHERE host IS NOT NULL
    AND (event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
),
days AS (
  SELECT host, unnest(generate_series(MIN(d)::TIMESTAMP, TIMESTAMP '2023-03-31', INTERVAL 1 DAY))::DATE AS date
  FROM act GROUP BY host
)
SELECT s.host,
       (SELECT list(a.d ORDER BY a.d) FROM act a WHERE a.host = s.host AND a.d <= s.date) AS host_activity_datelist,
       s.date
FROM days s
