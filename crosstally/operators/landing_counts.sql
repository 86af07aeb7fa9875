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
), c AS (
  SELECT client_id, day, count(*) AS total,
         count(*) FILTER (WHERE coalesce(lower(IS_TEST) = 'true', false) OR coalesce(lower(BILL_EMAIL) LIKE '%test%', false)) AS test
  FROM w WHERE rn = 1 GROUP BY 1, 2
)
SELECT s.client_id, s.day, c.total, c.test, c.total - c.test AS non_test, c.total IS NOT NULL AS available
FROM spine s LEFT JOIN c USING (client_id, day)
