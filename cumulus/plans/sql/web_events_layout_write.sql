-- Every event row with its UTC event date.
SELECT url, referrer, user_id, device_id, host, event_time, (event_time AT TIME ZONE 'UTC')::DATE AS event_date
FROM web_events
