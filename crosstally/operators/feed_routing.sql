WITH l AS (
  SELECT id, client_id, crm_id,
         lower(coalesce(regexp_replace(crm_name, '^\s+|\s+$', '', 'g'), '')) AS label
  FROM crm_credentials
)
SELECT id, client_id, label,
       CASE label WHEN 'sticky' THEN 'Sticky' WHEN 'konnektive' THEN 'Konnektive'
                  WHEN 'vrio' THEN 'VRIO' WHEN 'paysight' THEN 'Paysight' END AS routed_feed,
       CASE crm_id WHEN 1 THEN 'Sticky' WHEN 2 THEN 'VRIO' WHEN 3 THEN 'Konnektive' WHEN 4 THEN 'Paysight' END AS id_feed,
       coalesce(routed_feed = id_feed, false) AS agrees
FROM l
