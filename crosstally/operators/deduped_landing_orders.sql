WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-04-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d)),
r AS (
  SELECT l.*, d.day,
         coalesce(lower(regexp_replace(l.TRANSACTION_ID, '^\s+|\s+$', '', 'g')) NOT IN ('', '0', 'nan', 'none'), false) AS real
  FROM landing_snapshots l JOIN days d ON (
       (l.source = 'initial' AND l.folder_day = d.day
          AND (l.DATE_OF_SALE IS NULL OR l.DATE_OF_SALE = strftime(d.day, '%Y-%m-%d')))
    OR (l.source = 'updates' AND l.DATE_OF_SALE = strftime(d.day, '%Y-%m-%d')
          AND l.folder_day BETWEEN d.day AND DATE '2026-05-01'))
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_id, day, ORDER_ID
            ORDER BY real DESC, (source = 'updates') DESC, folder_day DESC, file_path DESC, row_index DESC) AS rn
  FROM r
)
SELECT client_id, day, ORDER_ID, TRANSACTION_ID, source, folder_day, file_path, row_index, IS_TEST, BILL_EMAIL, real,
       coalesce(lower(IS_TEST) = 'true', false) OR coalesce(lower(BILL_EMAIL) LIKE '%test%', false) AS is_test
FROM ranked WHERE rn = 1
