-- Per user: total and largest per-device hits and the sorted devices.
WITH p AS (
  SELECT user_id, device_id, COUNT(*)::BIGINT AS n
  FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2
)
SELECT user_id, SUM(n)::BIGINT AS total_hits, MAX(n)::BIGINT AS max_device_hits, list(device_id ORDER BY device_id) AS device_ids
FROM p GROUP BY 1
