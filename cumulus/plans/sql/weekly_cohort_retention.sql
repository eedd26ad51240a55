-- Every cohort with every later week, and who was active in it.
WITH act AS (
  SELECT DISTINCT user_id, date_trunc('week', (event_time AT TIME ZONE 'UTC')::DATE)::DATE AS w
  FROM web_events
  WHERE user_id IS NOT NULL AND (event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
),
cohort AS (SELECT user_id, MIN(w) AS c FROM act GROUP BY user_id),
sizes AS (SELECT c, COUNT(*) AS n FROM cohort GROUP BY c),
grid AS (SELECT c, n, unnest(range(0, (DATE '2023-03-27' - c) // 7 + 1))::INT AS k FROM sizes)
SELECT c AS cohort_week, k AS weeks_since_first, n AS cohort_users, a.active AS active_users, a.active / n AS retention_rate
FROM grid, LATERAL (SELECT COUNT(*) AS active FROM act JOIN cohort USING (user_id) WHERE cohort.c = grid.c AND act.w = grid.c + 7 * grid.k) a
