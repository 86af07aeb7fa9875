WITH grid AS (
  SELECT m.id AS client_id, CAST(d AS DATE) AS day
  FROM merchants m, range(DATE '2026-04-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)
), ov_ok AS (SELECT DISTINCT client_id FROM order_versions),
   st_ok AS (SELECT DISTINCT client_id FROM staging_rows),
o AS (
  SELECT client_id, date_of_sale AS day, count(*) AS n, count(*) FILTER (WHERE is_test_actual <> 'Yes') AS v
  FROM order_versions WHERE end_date = DATE '9999-12-31' GROUP BY 1, 2
), s AS (
  SELECT client_id, CAST(created_at AS DATE) AS day,
         count(*) FILTER (WHERE feed = 'Konnektive' AND txn_type IN ('SALE', 'AUTHORIZE')) AS k,
         count(*) FILTER (WHERE feed = 'Paysight') AS p
  FROM staging_rows WHERE end_date = DATE '9999-12-31' GROUP BY 1, 2
)
SELECT g.client_id, g.day,
  CASE WHEN g.client_id IN (SELECT client_id FROM ov_ok) THEN coalesce(o.n, 0) END AS orders_rows,
  CASE WHEN g.client_id IN (SELECT client_id FROM ov_ok) THEN coalesce(o.v, 0) END AS vrio_orders,
  CASE WHEN g.client_id IN (SELECT client_id FROM st_ok) THEN coalesce(s.k, 0) END AS raw_konnektive,
  CASE WHEN g.client_id IN (SELECT client_id FROM st_ok) THEN coalesce(s.p, 0) END AS raw_paysight
FROM grid g LEFT JOIN o USING (client_id, day) LEFT JOIN s USING (client_id, day)
