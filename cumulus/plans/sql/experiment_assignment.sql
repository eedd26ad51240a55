-- Cell of each logged-in user from the salted MD5 bucket.
WITH u AS (
  SELECT DISTINCT user_id,
         ('0x' || substr(md5('button_color_v3' || user_id::VARCHAR), 1, 8))::UBIGINT::BIGINT AS bucket
  FROM web_events WHERE user_id IS NOT NULL
)
SELECT user_id, 'button_color_v3' AS experiment, bucket,
       CASE WHEN bucket * 4 < 4294967296 THEN 'blue'
            WHEN bucket * 4 < 2 * 4294967296 THEN 'green'
            WHEN bucket * 4 < 3 * 4294967296 THEN 'red'
            ELSE 'orange' END AS cell
FROM u
