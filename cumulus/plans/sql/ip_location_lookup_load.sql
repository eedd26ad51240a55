-- Every address of the valid messages with its place, or {} when there is none.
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
n AS (
  SELECT *,
    CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
          AND split_part(ip, '.', 1)::INT <= 255 AND split_part(ip, '.', 2)::INT <= 255
          AND split_part(ip, '.', 3)::INT <= 255 AND split_part(ip, '.', 4)::INT <= 255
         THEN split_part(ip, '.', 1)::BIGINT * 16777216 + split_part(ip, '.', 2)::BIGINT * 65536
            + split_part(ip, '.', 3)::BIGINT * 256 + split_part(ip, '.', 4)::BIGINT END AS ipn
  FROM valid
)
SELECT DISTINCT n.ip,
       CASE WHEN r.start_ip IS NULL THEN '{}'
            ELSE json_object('country', COALESCE(r.country, ''), 'state', COALESCE(r.state, ''), 'city', COALESCE(r.city, ''))::VARCHAR
       END AS geodata
FROM n LEFT JOIN ip_ranges r ON n.ipn BETWEEN r.start_ip AND r.end_ip
WHERE n.ip IS NOT NULL
