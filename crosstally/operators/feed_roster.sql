SELECT m.id AS client_id, m.name AS client_name, min(c.id) AS credential_id, 'Sticky' AS feed
FROM merchants m JOIN crm_credentials c ON c.client_id = m.id AND c.crm_id = 1
WHERE m.is_active = true AND m.is_deleted = false
GROUP BY m.id, m.name
