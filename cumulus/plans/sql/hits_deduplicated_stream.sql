-- Of the deliveries of one hit, the one that arrived first.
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
)
SELECT topic_partition, record_offset, url, referrer, user_agent, host, ip, headers, event_timestamp
FROM valid JOIN hit_log USING (topic_partition, record_offset)
QUALIFY ROW_NUMBER() OVER (PARTITION BY url, referrer, user_agent, host, ip, event_timestamp ORDER BY received_at, topic_partition, record_offset) = 1
