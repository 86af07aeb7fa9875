WITH roster AS (
  SELECT m.id AS client_id FROM merchants m JOIN crm_credentials c ON c.client_id = m.id AND c.crm_id = 1
  WHERE m.is_active AND NOT m.is_deleted AND m.id NOT IN (10003, 10019) GROUP BY m.id
), spine AS (
  SELECT client_id, CAST(d AS DATE) AS day FROM roster, range(DATE '2026-04-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)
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
            ORDER BY real DESC, (source = 'updates') DESC, folder_day DESC, file_path DESC, row_index DESC) AS rn
  FROM r
), ids AS (
  SELECT DISTINCT client_id, day, ORDER_ID AS order_id FROM w
  WHERE rn = 1 AND NOT (coalesce(lower(IS_TEST) = 'true', false) OR coalesce(lower(BILL_EMAIL) LIKE '%test%', false))
    AND ORDER_ID IS NOT NULL AND regexp_replace(ORDER_ID, '^\s+|\s+$', '', 'g') NOT IN ('', 'nan', 'None')
), cur AS (
  SELECT client_id, order_id, count(*) AS n FROM order_versions WHERE end_date = DATE '9999-12-31' GROUP BY 1, 2
), per_day AS (
  SELECT i.client_id, i.day, count(*) AS landing_ids, sum(coalesce(c.n, 0)) AS matched_rows, count(c.n) AS matched_ids
  FROM ids i LEFT JOIN cur c ON c.client_id = i.client_id AND c.order_id = i.order_id GROUP BY 1, 2
)
SELECT s.client_id, s.day, coalesce(p.landing_ids, 0) AS landing_ids,
  CASE WHEN s.client_id IN (SELECT client_id FROM order_versions) THEN coalesce(p.matched_rows, 0) END AS matched_rows,
  CASE WHEN s.client_id IN (SELECT client_id FROM order_versions) THEN coalesce(p.matched_ids, 0) END AS matched_ids
FROM spine s LEFT JOIN per_day p USING (client_id, day)
