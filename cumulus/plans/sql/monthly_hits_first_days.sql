-- Hits of logged-in users on days 1-3 of each month-end snapshot's month.
WITH h AS (
  SELECT (event_time AT TIME ZONE 'UTC')::DATE AS d FROM web_events WHERE user_id IS NOT NULL
),
snaps AS (SELECT * FROM (VALUES (DATE '2023-01-31'), (DATE '2023-02-28'), (DATE '2023-03-31')) v(ds))
SELECT s.ds AS date_partition,
       date_trunc('month', s.ds)::DATE AS month_start,
       COUNT(*) FILTER (WHERE h.d = date_trunc('month', s.ds)::DATE)::BIGINT AS num_hits_first_day,
       COUNT(*) FILTER (WHERE h.d = date_trunc('month', s.ds)::DATE + 1)::BIGINT AS num_hits_second_day,
       COUNT(*) FILTER (WHERE h.d = date_trunc('month', s.ds)::DATE + 2)::BIGINT AS num_hits_third_day
FROM snaps s
JOIN h ON h.d BETWEEN date_trunc('month', s.ds)::DATE AND s.ds
GROUP BY 1, 2
