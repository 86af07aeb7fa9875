WITH j AS (SELECT client_id, subscription_id, body, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM billing_subscriptions),
k AS (
  SELECT client_id, subscription_id, body IS NOT NULL AS lookup_ok,
    json_extract_string(j, '$.status') AS status,
    json_extract_string(j, '$.items.data[0].id') AS item_id,
    json_extract_string(j, '$.items.data[0].price.id') AS price_id,
    coalesce(TRY_CAST(json_extract_string(j, '$.items.data[0].price.unit_amount') AS BIGINT),
             TRY_CAST(json_extract_string(j, '$.items.data[0].plan.amount') AS BIGINT)) AS cents,
    TRY_CAST(json_extract_string(j, '$.items.data[0].current_period_end') AS BIGINT) AS cpe,
    TRY_CAST(json_extract_string(j, '$.latest_invoice.status_transitions.paid_at') AS BIGINT) AS paid
  FROM j
)
SELECT client_id, subscription_id, lookup_ok, status, item_id, price_id,
  CAST(cents / 100.0 AS DECIMAL(18, 2)) AS price,
  CASE WHEN cpe IS NOT NULL AND cpe <> 0 THEN CAST(to_timestamp(cpe) AT TIME ZONE 'UTC' AS DATE) END AS next_payment,
  CASE WHEN paid IS NOT NULL AND paid <> 0 THEN CAST(to_timestamp(paid) AT TIME ZONE 'UTC' AS DATE) END AS last_paid
FROM k
