WITH w AS (
  SELECT DISTINCT client_id, order_id, date_of_sale, coalesce(is_test, false) AS is_test, coalesce(is_exclude, false) AS is_exclude
  FROM order_versions WHERE end_date = DATE '9999-12-31'
), m AS (
  SELECT DISTINCT client_id, order_id, date_of_sale, coalesce(is_test, 0) <> 0 AS is_test, coalesce(is_exclude, 0) <> 0 AS is_exclude
  FROM mirror_orders WHERE end_date = DATE '9999-12-31'
), d AS (
  SELECT *, 'insert' AS action FROM (SELECT * FROM w EXCEPT SELECT * FROM m)
  UNION ALL
  SELECT *, 'delete' AS action FROM (SELECT * FROM m EXCEPT SELECT * FROM w)
)
SELECT * FROM d
WHERE client_id IN (SELECT client_id FROM order_versions) AND client_id IN (SELECT client_id FROM mirror_orders)
