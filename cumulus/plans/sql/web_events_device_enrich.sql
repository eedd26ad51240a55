-- Logged-in hits paired with every matching device row.
SELECT e.user_id, e.device_id, e.url, e.referrer, e.host, e.event_time, d.browser_type, d.device_type, d.os_type
FROM web_events e JOIN devices d ON e.device_id = d.device_id
WHERE e.user_id IS NOT NULL
