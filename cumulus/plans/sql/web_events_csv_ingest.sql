-- A faithful export reads back as the event log itself.
SELECT url, referrer, user_id, device_id, host, event_time FROM web_events
