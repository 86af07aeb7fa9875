WITH roster AS (
  SELECT m.id AS client_id FROM merchants m JOIN crm_credentials c ON c.client_id = m.id AND c.crm_id = 1
  WHERE m.is_active AND NOT m.is_deleted AND m.id NOT IN (10003, 10019) GROUP BY m.id
), spine AS (
  SELECT client_id, CAST(d AS DATE) AS day FROM roster, range(DATE '2026-04-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)
), full_page AS (
  SELECT client_id, day, arg_min(http_status, page) AS st, arg_min(body, page) AS body
  FROM feed_responses WHERE feed = 'Sticky' AND slice = 'full' GROUP BY 1, 2
), feed AS (
  SELECT client_id, day,
    CASE WHEN st = 200 AND json_valid(body) AND json_type(body::JSON) = 'OBJECT'
         THEN coalesce(json_array_length(body::JSON, '$.order_id'), 0) END AS feed_count
  FROM full_page
), r AS (
  SELECT l.*, s.day,
         coalesce(lower(regexp_replace(l.TRANSACTION_ID, '^\s+|\s+$', '', 'g')) NOT IN ('', '0', 'nan', 'none'), false) AS real
  FROM landing_snapshots l JOIN spine s ON l.client_id = s.client_id AND (
       (l.source = 'initial' AND l.folder_day = s.day
          AND (l.DATE_OF_SALE IS NULL OR l.DATE_OF_SALE = strftime(s.day, '%Y-%m-%d')))
    OR (l.source = 'updates' AND l.DATE_OF_SALE = strftime(s.day, '%Y-%m-%d')
          AND l.folder_day BETWEEN s.day AND DATE '2026-05-01'))
), w AS (
  SELECT *, row_number() OVER (PARTITION BY client_id, day, ORDER_ID
            ORDER BY real DESC, (source = 'updates') DESC, folder_day DESC, file_path DESC, row_index DESC) AS rn,
         coalesce(lower(IS_TEST) = 'true', false) OR coalesce(lower(BILL_EMAIL) LIKE '%test%', false) AS t
  FROM r
), lc AS (
  SELECT client_id, day, count(*) AS total, count(*) FILTER (WHERE t) AS test FROM w WHERE rn = 1 GROUP BY 1, 2
), ids AS (
  SELECT client_id, day, ORDER_ID AS order_id FROM w
  WHERE rn = 1 AND NOT t AND ORDER_ID IS NOT NULL AND regexp_replace(ORDER_ID, '^\s+|\s+$', '', 'g') NOT IN ('', 'nan', 'None')
), cur AS (
  SELECT client_id, order_id, count(*) AS n FROM order_versions WHERE end_date = DATE '9999-12-31' GROUP BY 1, 2
), wh AS (
  SELECT i.client_id, i.day, sum(coalesce(c.n, 0)) AS matched FROM ids i
  LEFT JOIN cur c ON c.client_id = i.client_id AND c.order_id = i.order_id GROUP BY 1, 2
), x AS (
  SELECT s.client_id, s.day, f.feed_count, lc.total, lc.test, lc.total - lc.test AS non_test,
    CASE WHEN s.client_id IN (SELECT client_id FROM order_versions) THEN coalesce(wh.matched, 0) END AS whc
  FROM spine s LEFT JOIN feed f USING (client_id, day) LEFT JOIN lc USING (client_id, day) LEFT JOIN wh USING (client_id, day)
), v AS (
  SELECT *,
    greatest(0, feed_count - total) > greatest(5, 0.01 * greatest(0, feed_count) + 1.65 * sqrt(0.01 * greatest(0, feed_count))) AS blob_fail,
    greatest(non_test, whc) AS ref, least(non_test, whc) AS lo
  FROM x
), z AS (
  SELECT *,
    CASE WHEN feed_count IS NULL OR total IS NULL THEN 'ERROR'
         WHEN blob_fail THEN 'FAIL'
         WHEN whc IS NULL THEN 'ERROR'
         WHEN ref - lo <= greatest(5, 0.01 * ref + 1.65 * sqrt(0.01 * ref)) THEN 'PASS' ELSE 'FAIL' END AS core_status
  FROM v
)
SELECT client_id, day, core_status,
  CASE WHEN core_status = 'FAIL' AND blob_fail THEN 'API vs Blob' END AS step_failed,
  CASE WHEN core_status <> 'ERROR' THEN feed_count END AS feed_count,
  CASE WHEN core_status <> 'ERROR' THEN total END AS landing_total,
  CASE WHEN core_status <> 'ERROR' AND NOT blob_fail THEN non_test END AS landing_non_test,
  CASE WHEN core_status <> 'ERROR' AND NOT blob_fail THEN test END AS landing_test,
  CASE WHEN core_status <> 'ERROR' AND NOT blob_fail THEN whc END AS warehouse_count,
  CASE WHEN core_status <> 'ERROR' THEN
    CASE WHEN feed_count = 0 THEN CASE WHEN total = 0 THEN 100.0 ELSE 0.0 END ELSE total * 100.0 / feed_count END END AS feed_landing_pct,
  CASE WHEN core_status <> 'ERROR' AND NOT blob_fail THEN
    CASE WHEN ref = 0 THEN 100.0 ELSE lo * 100.0 / ref END END AS landing_warehouse_pct
FROM z
