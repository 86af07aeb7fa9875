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
)
SELECT g.client_id, g.day,
  CASE WHEN g.client_id IN (SELECT client_id FROM order_versions) THEN coalesce(w.n, 0) END AS warehouse_distinct,
  CASE WHEN g.client_id IN (SELECT client_id FROM mirror_orders) THEN coalesce(m.n, 0) END AS mirror_distinct,
  CASE WHEN g.client_id IN (SELECT client_id FROM enriched_orders) THEN coalesce(e.n, 0) END AS enriched_distinct
FROM grid g LEFT JOIN w USING (client_id, day) LEFT JOIN m USING (client_id, day) LEFT JOIN e USING (client_id, day)
