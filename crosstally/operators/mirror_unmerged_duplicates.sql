WITH c AS (
  SELECT client_id, date_of_sale, order_id, count(*) AS n FROM mirror_orders
  WHERE end_date = DATE '9999-12-31' AND order_id IS NOT NULL AND date_of_sale IS NOT NULL GROUP BY 1, 2, 3
)
SELECT client_id, date_of_sale, sum(n) AS rows, count(*) AS distinct_ids, sum(n) - count(*) AS extra,
       count(*) FILTER (WHERE n > 1) AS dup_ids
FROM c GROUP BY 1, 2 HAVING sum(n) > count(*)
