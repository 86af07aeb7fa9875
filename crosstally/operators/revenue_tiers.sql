WITH s AS (
  SELECT client_id, sum(order_total) AS s FROM enriched_orders
  WHERE row_kind IN ('order', 'alert_orphan', 'alert_event')
    AND kind = 'sale' AND is_approved AND date BETWEEN DATE '2026-04-01' AND DATE '2026-05-01'
  GROUP BY 1
), r AS (
  SELECT m.id AS client_id,
    CASE WHEN m.id IN (SELECT client_id FROM enriched_orders) THEN coalesce(s.s, 0) END AS revenue
  FROM merchants m LEFT JOIN s ON s.client_id = m.id
)
SELECT client_id, revenue,
  CASE WHEN revenue IS NULL THEN NULL WHEN revenue <= 10000 THEN 99 WHEN revenue <= 50000 THEN 499
       WHEN revenue <= 500000 THEN 1299 WHEN revenue <= 3000000 THEN 2499 ELSE 3999 END AS tier
FROM r
