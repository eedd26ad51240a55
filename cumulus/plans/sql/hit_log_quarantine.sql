-- Messages set aside by decoding, with the first reason that applies.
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
r AS (
  SELECT h.topic_partition, h.record_offset, h.received_at, h.payload,
    CASE WHEN NOT p.is_obj THEN 'not_json_object'
         WHEN p.event_time IS NULL THEN 'missing_event_time'
         WHEN NOT regexp_full_match(p.event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN 'bad_event_time_format'
         WHEN try_strptime(p.event_time, '%Y-%m-%dT%H:%M:%S.%gZ') IS NULL THEN 'invalid_event_time'
    END AS reason
  FROM hit_log h JOIN p USING (topic_partition, record_offset)
)
SELECT * FROM r WHERE reason IS NOT NULL
