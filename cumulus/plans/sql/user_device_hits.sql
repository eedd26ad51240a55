-- Hits and sorted distinct hosts per (user, device).
SELECT user_id, device_id, COUNT(*)::BIGINT AS num_hits, list(DISTINCT host ORDER BY host) AS hosts
FROM web_events WHERE user_id IS NOT NULL AND device_id IS NOT NULL
GROUP BY 1, 2
