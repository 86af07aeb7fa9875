WITH p AS (
  SELECT client_id, day, slice, arg_min(http_status, page) AS st, arg_min(body, page) AS body
  FROM feed_responses WHERE feed = 'Konnektive' AND slice IN ('SALE', 'AUTHORIZE') GROUP BY 1, 2, 3
), j AS (
  SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM p
)
SELECT client_id, day, slice,
  CASE WHEN st = 200 AND json_type(j, '$.message') = 'OBJECT' AND json_exists(j, '$.message.totalResults')
         THEN TRY_CAST(json_extract_string(j, '$.message.totalResults') AS BIGINT)
       WHEN st = 200 AND ((json_type(j, '$.result') = 'VARCHAR' AND json_extract_string(j, '$.result') = 'ERROR')
                      OR (json_type(j, '$.message') = 'VARCHAR' AND json_extract_string(j, '$.message') = 'EMPTY'))
         THEN 0 END AS total
FROM j
