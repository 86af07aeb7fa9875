WITH roster AS (
  SELECT m.id AS client_id FROM merchants m JOIN crm_credentials c ON c.client_id = m.id AND c.crm_id = 3
  WHERE m.is_active AND NOT m.is_deleted AND m.id NOT IN (10003, 10019) GROUP BY m.id
), spine AS (
  SELECT client_id, CAST(d AS DATE) AS day FROM roster, range(DATE '2026-04-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)
), p AS (
  SELECT client_id, day, slice, arg_min(http_status, page) AS st, arg_min(body, page) AS body
  FROM feed_responses WHERE feed = 'Konnektive' AND slice IN ('SALE', 'AUTHORIZE') GROUP BY 1, 2, 3
), j AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM p),
tot AS (
  SELECT client_id, day, slice,
    CASE WHEN st = 200 AND json_type(j, '$.message') = 'OBJECT' AND json_exists(j, '$.message.totalResults')
           THEN TRY_CAST(json_extract_string(j, '$.message.totalResults') AS BIGINT)
         WHEN st = 200 AND ((json_type(j, '$.result') = 'VARCHAR' AND json_extract_string(j, '$.result') = 'ERROR')
                        OR (json_type(j, '$.message') = 'VARCHAR' AND json_extract_string(j, '$.message') = 'EMPTY'))
           THEN 0 END AS total
  FROM j
), feed AS (
  SELECT client_id, day,
    CASE WHEN count(*) FILTER (WHERE slice = 'SALE') > 0 AND count(*) FILTER (WHERE slice = 'AUTHORIZE') > 0
         THEN max(total) FILTER (WHERE slice = 'SALE') + max(total) FILTER (WHERE slice = 'AUTHORIZE') END AS fc
  FROM tot GROUP BY 1, 2
), raw AS (
  SELECT client_id, CAST(created_at AS DATE) AS day, count(*) AS n FROM staging_rows
  WHERE end_date = DATE '9999-12-31' AND feed = 'Konnektive' AND txn_type IN ('SALE', 'AUTHORIZE') GROUP BY 1, 2
), x AS (
  SELECT s.client_id, s.day, f.fc,
    CASE WHEN s.client_id IN (SELECT client_id FROM staging_rows) THEN coalesce(r.n, 0) END AS wc
  FROM spine s LEFT JOIN feed f USING (client_id, day) LEFT JOIN raw r USING (client_id, day)
), y AS (
  SELECT *, fc IS NOT NULL AND wc IS NOT NULL AS ok, greatest(fc, wc) AS ref, least(fc, wc) AS lo FROM x
)
SELECT client_id, day,
  CASE WHEN NOT ok THEN 'ERROR' WHEN ref - lo <= greatest(5, 0.01 * ref + 1.65 * sqrt(0.01 * ref)) THEN 'PASS' ELSE 'FAIL' END AS core_status,
  CASE WHEN ok THEN fc END AS feed_count, CASE WHEN ok THEN wc END AS warehouse_count,
  CASE WHEN ok THEN ref - lo END AS diff,
  CASE WHEN ok THEN greatest(5, 0.01 * ref + 1.65 * sqrt(0.01 * ref)) END AS allowed,
  CASE WHEN ok THEN CASE WHEN ref = 0 THEN 100.0 ELSE lo * 100.0 / ref END END AS match_pct
FROM y
