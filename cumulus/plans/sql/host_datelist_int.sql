-- Per host: sum of 2^(31 - d) over distinct active dates d = 0..31 days before 2023-03-31.
WITH act AS (
  SELECT DISTINCT host, (event_time AT TIME ZONE 'UTC')::DATE AS d
  FROM web_events
  WHERE host IS NOT NULL
    AND (event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
)
SELECT host,
       COALESCE(SUM(CASE WHEN DATE '2023-03-31' - d BETWEEN 0 AND 31
                         THEN (1::BIGINT << (31 - (DATE '2023-03-31' - d))::INT) END), 0)::BIGINT AS datelist_int,
       DATE '2023-03-31' AS date
FROM act
GROUP BY host
