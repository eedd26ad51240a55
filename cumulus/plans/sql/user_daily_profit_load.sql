-- Revenue at 49.00 a purchase, cost at 0.01 a hit, and profit so far, per user and day.
WITH h AS (SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL),
d AS (
  SELECT user_id, (event_time AT TIME ZONE 'UTC')::DATE AS date, COUNT(*) AS hits, COUNT(*) FILTER (url = '/checkout/complete') AS purchases
  FROM h GROUP BY 1, 2 HAVING date BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
)
SELECT user_id, date, hits, purchases, purchases * 49.00 AS revenue, hits * 0.01 AS cost, purchases * 49.00 - hits * 0.01 AS profit,
       (SELECT SUM(o.purchases * 49.00 - o.hits * 0.01) FROM d o WHERE o.user_id = d.user_id AND o.date <= d.date) AS profit_so_far
FROM d
