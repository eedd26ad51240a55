-- Flags and counts of each host's 32-day bitmap as of 2023-03-31.
WITH act AS (
  SELECT DISTINCT host, (event_time AT TIME ZONE 'UTC')::DATE AS d
  FROM web_events
  WHERE host IS NOT NULL
    AND (event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
),
b AS (
  SELECT host,
         COALESCE(SUM(CASE WHEN DATE '2023-03-31' - d BETWEEN 0 AND 31
                           THEN (1::BIGINT << (31 - (DATE '2023-03-31' - d))::INT) END), 0)::BIGINT AS datelist_int
  FROM act GROUP BY host
)
SELECT host, datelist_int,
       bit_count(datelist_int) > 0 AS monthly_active,
       bit_count(datelist_int)::INT AS l32,
       bit_count(datelist_int & 4261412864) > 0 AS weekly_active,
       bit_count(datelist_int & 4261412864)::INT AS l7,
       (datelist_int & 33292288) <> 0 AS weekly_active_previous_week,
       (datelist_int & 2147483648) <> 0 AS daily_active
FROM b
