SELECT client_id, date, coalesce(sum(order_total), 0) AS revenue, count(DISTINCT order_id) AS orders
FROM enriched_orders
WHERE row_kind IN ('order', 'alert_orphan', 'alert_event')
  AND kind = 'sale' AND is_approved AND date IS NOT NULL
GROUP BY 1, 2
