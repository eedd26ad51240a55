-- Per device: total and largest per-user hits and the sorted users.
WITH p AS (
  SELECT user_id, device_id, COUNT(*)::BIGINT AS n
  FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL GROUP BY 1, 2
)
SELECT device_id, SUM(n)::BIGINT AS total_hits, MAX(n)::BIGINT AS max_user_hits, list(user_id ORDER BY user_id) AS user_ids
FROM p GROUP BY 1
