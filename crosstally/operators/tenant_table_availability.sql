WITH counts AS (
  SELECT client_id, 'order_versions' AS table_name, count(*) AS n FROM order_versions GROUP BY 1
  UNION ALL SELECT client_id, 'staging_rows', count(*) FROM staging_rows GROUP BY 1
  UNION ALL SELECT client_id, 'mirror_orders', count(*) FROM mirror_orders GROUP BY 1
  UNION ALL SELECT client_id, 'enriched_orders', count(*) FROM enriched_orders GROUP BY 1
), grid AS (
  SELECT m.id AS client_id, t.table_name
  FROM merchants m, (VALUES ('order_versions'), ('staging_rows'), ('mirror_orders'), ('enriched_orders')) t(table_name)
)
SELECT g.client_id, g.table_name, c.n IS NOT NULL AS available, coalesce(c.n, 0) AS n_rows
FROM grid g LEFT JOIN counts c USING (client_id, table_name)
