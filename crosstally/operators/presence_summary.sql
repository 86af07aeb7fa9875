WITH active AS (SELECT id AS client_id FROM merchants WHERE is_active AND NOT is_deleted),
w AS (SELECT * FROM (VALUES (3), (7)) t(window_days)),
x AS (
  SELECT w.window_days,
    (SELECT count(*) FROM active) AS active,
    (SELECT count(*) FROM active a WHERE EXISTS (SELECT 1 FROM dispute_events e WHERE e.client_id = a.client_id
       AND e.kind = 'alert' AND e.event_date BETWEEN DATE '2026-04-30' - (w.window_days - 1) AND DATE '2026-04-30')) AS with_data,
    (SELECT count(*) FROM dispute_events e WHERE e.kind = 'alert'
       AND e.event_date BETWEEN DATE '2026-04-30' - (w.window_days - 1) AND DATE '2026-04-30') AS total_events
  FROM w
)
SELECT window_days, active, with_data, active - with_data AS missing, total_events,
  CASE WHEN window_days = 3 THEN active - with_data > 0 END AS failed
FROM x
