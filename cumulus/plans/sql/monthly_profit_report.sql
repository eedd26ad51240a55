-- Monthly revenue, cost and profit over all hits, and what each active user brings.
WITH h AS (SELECT DISTINCT * FROM web_events),
m AS (SELECT unnest([DATE '2023-01-01', DATE '2023-02-01', DATE '2023-03-01']) AS month_start),
t AS (
  SELECT m.month_start, COUNT(h.event_time) AS hits, COUNT(*) FILTER (h.url = '/checkout/complete') AS purchases,
         COUNT(h.event_time) FILTER (h.user_id IS NULL) AS out_hits, COUNT(*) FILTER (h.url = '/checkout/complete' AND h.user_id IS NULL) AS out_purchases,
         COUNT(DISTINCT h.user_id) AS active_users, COUNT(DISTINCT h.user_id) FILTER (h.url = '/checkout/complete') AS paying_users
  FROM m LEFT JOIN h ON date_trunc('month', (h.event_time AT TIME ZONE 'UTC')::DATE) = m.month_start
  GROUP BY 1
)
SELECT month_start, purchases * 49.00 AS revenue, hits * 0.01 AS cost, purchases * 49.00 - hits * 0.01 AS profit,
       out_purchases * 49.00 - out_hits * 0.01 AS logged_out_profit, active_users, paying_users,
       (purchases * 49.00 - hits * 0.01)::DOUBLE / NULLIF(purchases * 49.00, 0)::DOUBLE AS margin,
       (purchases * 49.00 - hits * 0.01)::DOUBLE / NULLIF(active_users, 0) AS profit_per_active_user
FROM t
