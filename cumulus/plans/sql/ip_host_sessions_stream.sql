-- Sessions per (ip, host): a new one starts after a gap of more than five minutes.
WITH j AS (
  SELECT topic_partition, record_offset, CASE WHEN json_valid(payload) THEN payload END AS payload
  FROM hit_log
),
m AS (
  SELECT topic_partition, record_offset, payload, COALESCE(json_type(payload) = 'OBJECT', false) AS is_obj
  FROM j
),
p AS (
  SELECT topic_partition, record_offset,
         CASE WHEN is_obj THEN payload->>'url' END AS url,
         CASE WHEN is_obj THEN payload->>'referrer' END AS referrer,
         CASE WHEN is_obj THEN payload->>'user_agent' END AS user_agent,
         CASE WHEN is_obj THEN payload->>'host' END AS host,
         CASE WHEN is_obj THEN payload->>'ip' END AS ip,
         CASE WHEN is_obj THEN payload->>'headers' END AS headers,
         CASE WHEN is_obj THEN payload->>'event_time' END AS event_time,
         is_obj
  FROM m
),
valid AS (
  SELECT topic_partition, record_offset, url, referrer, user_agent, host, ip, headers, event_time,
         try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ')::TIMESTAMP AS event_timestamp
  FROM p
  WHERE is_obj AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
    AND try_strptime(event_time, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL
),
o AS (
  SELECT ip, host, event_timestamp,
         CASE WHEN lag(event_timestamp) OVER w IS NULL
                OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS new_session
  FROM valid WHERE ip IS NOT NULL AND host IS NOT NULL
  WINDOW w AS (PARTITION BY ip, host ORDER BY event_timestamp)
),
s AS (SELECT *, SUM(new_session) OVER (PARTITION BY ip, host ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT ip, host, MIN(event_timestamp) AS session_start, MAX(event_timestamp) + INTERVAL 5 MINUTE AS session_end,
       COUNT(*)::BIGINT AS num_events
FROM s GROUP BY ip, host, sid
