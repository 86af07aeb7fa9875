WITH roster AS (
  SELECT m.id AS client_id, m.name AS client_name, min(c.id) AS credential_id
  FROM merchants m JOIN crm_credentials c ON c.client_id = m.id AND c.crm_id = 1
  WHERE m.is_active = true AND m.is_deleted = false AND m.id NOT IN (10003, 10019)
  GROUP BY m.id, m.name
)
SELECT client_id, client_name, credential_id, CAST(d AS DATE) AS day
FROM roster, range(DATE '2026-04-01', DATE '2026-05-01', INTERVAL 1 DAY) AS t(d)
