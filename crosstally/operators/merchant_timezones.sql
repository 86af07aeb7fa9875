WITH s AS (
  SELECT m.id AS client_id, st.timezone AS raw
  FROM merchants m LEFT JOIN merchant_status st ON st.client_id = m.id
), zones AS (
  SELECT name FROM pg_timezone_names() WHERE name NOT LIKE 'posix/%' AND name NOT LIKE 'right/%'
)
SELECT client_id, raw,
       CASE raw WHEN 'ICT' THEN 'Asia/Bangkok' WHEN 'EST' THEN 'America/New_York'
                WHEN 'PST' THEN 'America/Los_Angeles' WHEN 'CST' THEN 'America/Chicago'
                WHEN 'MST' THEN 'America/Denver' WHEN 'GMT' THEN 'Europe/London' WHEN 'UTC' THEN 'UTC'
                ELSE CASE WHEN raw IN (SELECT name FROM zones) THEN raw ELSE 'UTC' END END AS zone
FROM s
