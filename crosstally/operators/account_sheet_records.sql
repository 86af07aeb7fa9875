WITH f AS (
  SELECT record_id, position, fields::JSON AS j FROM account_records
), c AS (
  SELECT record_id, position,
    CASE WHEN json_type(j, '$."Client ID"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$."Client ID"') AS BIGINT)
         WHEN json_type(j, '$."Client ID"') = 'VARCHAR'
              AND regexp_matches(trim(json_extract_string(j, '$."Client ID"')), '^[+-]?[0-9]+$')
         THEN CAST(trim(json_extract_string(j, '$."Client ID"')) AS BIGINT) END AS client_id,
    coalesce(json_type(j, '$."New Pricing model"') = 'BOOLEAN' AND CAST(json_extract(j, '$."New Pricing model"') AS BOOLEAN), false) AS opted_in
  FROM f
)
SELECT * FROM c WHERE client_id IS NOT NULL
