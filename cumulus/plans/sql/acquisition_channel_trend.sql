-- New users per channel and day; totals by correlated sums.
WITH firsts AS (
  SELECT arg_min(struct_pack(r := referrer), (event_time, url, host, COALESCE('1' || referrer, '0'))) AS f, MIN(event_time) AS t
  FROM web_events
  WHERE user_id IS NOT NULL AND (event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
  GROUP BY user_id
),
daily AS (
  SELECT CASE WHEN f.r IS NULL THEN 'unknown' WHEN contains(f.r, 'workfolk') THEN 'Workfolk' WHEN contains(f.r, 'chrp') THEN 'Chirp'
              WHEN contains(f.r, 'findwell') THEN 'Findwell' WHEN contains(f.r, 'wkfk') THEN 'Workfolk'
              WHEN contains(f.r, 'bramblecourse') OR contains(f.r, 'tallowfen') THEN 'On Site' ELSE f.r END AS channel,
         (t AT TIME ZONE 'UTC')::DATE AS date, COUNT(*) AS new_users
  FROM firsts GROUP BY 1, 2
)
SELECT channel, date, new_users,
       (SELECT SUM(new_users) FROM daily o WHERE o.channel = d.channel AND date_trunc('month', o.date) = date_trunc('month', d.date))::BIGINT AS month_total,
       (SELECT SUM(new_users) FROM daily o WHERE o.channel = d.channel AND o.date <= d.date)::BIGINT AS running_total,
       (SELECT SUM(new_users) FROM daily o WHERE o.channel = d.channel)::BIGINT AS overall_total
FROM daily d
