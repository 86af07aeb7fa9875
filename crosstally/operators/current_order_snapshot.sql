SELECT client_id, order_id, max(date_of_sale) AS date_of_sale, count(*) AS n_current,
       count(DISTINCT coalesce(CAST(date_of_sale AS VARCHAR), '<null>')) > 1 AS conflicting
FROM order_versions
WHERE end_date = DATE '9999-12-31' AND order_id IS NOT NULL
GROUP BY client_id, order_id
