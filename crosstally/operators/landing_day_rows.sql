WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-04-01', DATE '2026-05-01', INTERVAL 1 DAY) t(d))
SELECT l.client_id, d.day, l.source, l.file_path, l.row_index,
       l.ORDER_ID, l.TRANSACTION_ID, l.DATE_OF_SALE, l.IS_TEST, l.BILL_EMAIL
FROM landing_snapshots l JOIN days d ON (
     (l.source = 'initial' AND l.folder_day = d.day
        AND (l.DATE_OF_SALE IS NULL OR l.DATE_OF_SALE = strftime(d.day, '%Y-%m-%d')))
  OR (l.source = 'updates' AND l.DATE_OF_SALE = strftime(d.day, '%Y-%m-%d')
        AND l.folder_day BETWEEN d.day AND DATE '2026-05-01'))
