WITH o AS (
  SELECT client_id, order_id,
         max(date_of_sale) FILTER (WHERE end_date = DATE '9999-12-31') AS current_day,
         min(date_of_sale) FILTER (WHERE end_date <> DATE '9999-12-31') AS earliest_day,
         count(*) AS versions,
         count(*) FILTER (WHERE end_date = DATE '9999-12-31') AS n_cur,
         count(*) FILTER (WHERE end_date <> DATE '9999-12-31') AS n_closed
  FROM order_versions WHERE order_id IS NOT NULL GROUP BY 1, 2
)
SELECT o.client_id, o.order_id, o.current_day, o.earliest_day, o.versions FROM o
WHERE n_cur > 0 AND n_closed > 0 AND EXISTS (
  SELECT 1 FROM order_versions v
  WHERE v.client_id = o.client_id AND v.order_id = o.order_id AND v.end_date <> DATE '9999-12-31'
    AND v.date_of_sale IS DISTINCT FROM o.current_day)
