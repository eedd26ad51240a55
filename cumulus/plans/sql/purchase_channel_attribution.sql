-- First, last and shared credit for every purchase, from a join with all earlier touches.
WITH h AS (SELECT DISTINCT * FROM web_events WHERE user_id IS NOT NULL),
t AS (
  SELECT user_id, event_time, referrer,
         CASE WHEN contains(referrer, 'workfolk') THEN 'Workfolk' WHEN contains(referrer, 'chrp') THEN 'Chirp'
              WHEN contains(referrer, 'findwell') THEN 'Findwell' WHEN contains(referrer, 'wkfk') THEN 'Workfolk'
              WHEN contains(referrer, 'bramblecourse') OR contains(referrer, 'tallowfen') THEN 'On Site' ELSE referrer END AS channel
  FROM h WHERE referrer <> ''
),
p AS (SELECT row_number() OVER () AS id, user_id, event_time FROM h WHERE url = '/checkout/complete'),
j AS (
  SELECT p.id, t.channel, row_number() OVER (PARTITION BY p.id ORDER BY t.event_time, t.referrer) AS up,
         row_number() OVER (PARTITION BY p.id ORDER BY t.event_time DESC, t.referrer DESC) AS down
  FROM p JOIN t ON t.user_id = p.user_id AND t.event_time <= p.event_time AND t.channel <> 'On Site'
),
c AS (
  SELECT id, channel, MAX((up = 1)::INT) AS f, MAX((down = 1)::INT) AS l, 1.0::DOUBLE / COUNT(*) OVER (PARTITION BY id) AS s
  FROM j GROUP BY id, channel
  UNION ALL SELECT id, 'unknown', 1, 1, 1 FROM p WHERE id NOT IN (SELECT id FROM j)
)
SELECT channel, SUM(f)::BIGINT AS first_touch_purchases, SUM(l)::BIGINT AS last_touch_purchases, SUM(s) AS shared_purchases
FROM c GROUP BY channel
