WITH active AS (SELECT id AS client_id, name FROM merchants WHERE is_active AND NOT is_deleted),
w AS (SELECT * FROM (VALUES (3), (7)) t(window_days))
SELECT w.window_days, a.client_id, a.name FROM active a, w
WHERE NOT EXISTS (
  SELECT 1 FROM dispute_events e WHERE e.client_id = a.client_id AND e.kind = 'alert'
    AND e.event_date BETWEEN DATE '2026-04-30' - (w.window_days - 1) AND DATE '2026-04-30')
