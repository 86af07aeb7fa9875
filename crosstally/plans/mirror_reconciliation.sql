WITH grid AS (
  SELECT m.id AS client_id, CAST(d AS DATE) AS day
  FROM merchants m, range(DATE '2026-04-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)
), w AS (
  SELECT client_id, date_of_sale AS day, count(DISTINCT order_id) AS n FROM order_versions
  WHERE end_date = DATE '9999-12-31' AND is_test IS NOT TRUE AND is_exclude IS NOT TRUE GROUP BY 1, 2
), m AS (
  SELECT client_id, date_of_sale AS day, count(DISTINCT order_id) AS n FROM mirror_orders
  WHERE end_date = DATE '9999-12-31' AND coalesce(is_test, 0) = 0 AND coalesce(is_exclude, 0) = 0 GROUP BY 1, 2
), e AS (
  SELECT client_id, date_of_sale AS day, count(DISTINCT order_id) AS n FROM enriched_orders
  WHERE kind = 'sale' AND row_kind = 'order' AND coalesce(is_test, 0) = 0 AND coalesce(is_exclude, 0) = 0 GROUP BY 1, 2
), c AS (
  SELECT g.client_id, g.day,
    CASE WHEN g.client_id IN (SELECT client_id FROM order_versions) THEN coalesce(w.n, 0) END AS wd,
    CASE WHEN g.client_id IN (SELECT client_id FROM mirror_orders) THEN coalesce(m.n, 0) END AS md,
    CASE WHEN g.client_id IN (SELECT client_id FROM enriched_orders) THEN coalesce(e.n, 0) END AS ed
  FROM grid g LEFT JOIN w USING (client_id, day) LEFT JOIN m USING (client_id, day) LEFT JOIN e USING (client_id, day)
), p AS (
  SELECT *,
    coalesce(wd IS NOT NULL AND md IS NOT NULL AND greatest(wd, md) - least(wd, md) <= greatest(5, 0.01 * greatest(wd, md) + 1.65 * sqrt(0.01 * greatest(wd, md))), false) AS sync_pass,
    coalesce(md IS NOT NULL AND ed IS NOT NULL AND greatest(md, ed) - least(md, ed) <= greatest(5, 0.01 * greatest(md, ed) + 1.65 * sqrt(0.01 * greatest(md, ed))), false) AS enriched_pass
  FROM c
)
SELECT client_id, day, wd AS warehouse_distinct, md AS mirror_distinct, ed AS enriched_distinct,
  CASE WHEN wd IS NULL OR md IS NULL THEN NULL WHEN greatest(wd, md) = 0 THEN 100.0 ELSE least(wd, md) * 100.0 / greatest(wd, md) END AS sync_pct,
  CASE WHEN md IS NULL OR ed IS NULL THEN NULL WHEN greatest(md, ed) = 0 THEN 100.0 ELSE least(md, ed) * 100.0 / greatest(md, ed) END AS enriched_pct,
  sync_pass, enriched_pass, sync_pass AND enriched_pass AS mirrors_pass
FROM p
