-- Daily hits per referrer channel and url with rolling sums and shares.
WITH c AS (
  SELECT CASE WHEN strpos(referrer, 'workfolk') > 0 THEN 'Workfolk'
              WHEN strpos(referrer, 'chrp') > 0 THEN 'Chirp'
              WHEN strpos(referrer, 'findwell') > 0 THEN 'Findwell'
              WHEN strpos(referrer, 'wkfk') > 0 THEN 'Workfolk'
              WHEN strpos(referrer, 'bramblecourse') > 0 OR strpos(referrer, 'tallowfen') > 0 THEN 'On Site'
              ELSE referrer END AS referrer,
         url, (event_time AT TIME ZONE 'UTC')::DATE AS event_date
  FROM web_events WHERE referrer IS NOT NULL
),
daily AS (SELECT referrer, url, event_date, COUNT(*)::BIGINT AS num_hits FROM c GROUP BY ALL),
w AS (
  SELECT *,
    SUM(num_hits) OVER (PARTITION BY referrer, url ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)::BIGINT AS weekly_rolling_count,
    SUM(num_hits) OVER (PARTITION BY referrer, url ORDER BY event_date ROWS BETWEEN 13 PRECEDING AND 6 PRECEDING)::BIGINT AS previous_weekly_rolling_count,
    num_hits::DOUBLE / SUM(num_hits) OVER (PARTITION BY referrer, url, date_trunc('month', event_date)) AS pct_of_month,
    num_hits::DOUBLE / SUM(num_hits) OVER (PARTITION BY referrer, url) AS pct_of_total,
    SUM(num_hits) OVER (PARTITION BY referrer, url) AS total
  FROM daily
)
SELECT referrer, url, event_date, num_hits, weekly_rolling_count, previous_weekly_rolling_count, pct_of_month, pct_of_total
FROM w WHERE total > 500
