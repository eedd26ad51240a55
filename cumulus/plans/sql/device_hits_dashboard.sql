-- Hits per device type, browser and system, counted once for each report level.
WITH paired AS (
  SELECT COALESCE(os_type, 'unknown') AS os, COALESCE(device_type, 'unknown') AS device, COALESCE(browser_type, 'unknown') AS browser
  FROM web_events, devices
  WHERE web_events.device_id = devices.device_id
)
SELECT 'os_type__device_type__browser' AS aggregation_level, os AS os_type, device AS device_type, browser AS browser_type, COUNT(*) AS number_of_hits
FROM paired GROUP BY os, device, browser
UNION ALL SELECT 'browser_type', '(overall)', '(overall)', browser, COUNT(*) FROM paired GROUP BY browser
UNION ALL SELECT 'device_type', '(overall)', device, '(overall)', COUNT(*) FROM paired GROUP BY device
UNION ALL SELECT 'os_type', os, '(overall)', '(overall)', COUNT(*) FROM paired GROUP BY os
