-- Each user's earliest and latest hit, by time, url, host and referrer.
WITH hits AS (
  SELECT user_id, event_time, url, host, referrer,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_time, url, host, referrer NULLS FIRST) AS up,
         ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_time DESC, url DESC, host DESC, referrer DESC NULLS LAST) AS down
  FROM web_events
  WHERE user_id IS NOT NULL AND (event_time AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2023-01-01' AND DATE '2023-03-31'
)
SELECT a.user_id, a.event_time AS first_seen_at, a.url AS first_url, a.referrer AS first_referrer,
       z.event_time AS last_seen_at, z.url AS last_url, z.host AS last_host
FROM hits a JOIN hits z ON a.user_id = z.user_id AND a.up = 1 AND z.down = 1
