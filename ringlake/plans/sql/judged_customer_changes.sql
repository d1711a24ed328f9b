-- Every customer change, typed, and whether it is valid.
SELECT *,
    (_rescued_data IS NULL AND sequence > 0
     AND list_count([event_id, customer_id, effective_at::VARCHAR]) = 3
     AND CASE op
         WHEN 'D' THEN true
         WHEN 'U' THEN list_count([customer_name, region, segment]) = 3
             AND regexp_full_match(email, '[^@[:space:]]+@[^@[:space:]]+\.[^@[:space:]]+')
     END) IS TRUE AS valid
FROM (
    SELECT * REPLACE (
        timezone('UTC', TRY_CAST(effective_at AS TIMESTAMPTZ)) AS effective_at,
        lower(trim(email, ' ')) AS email,
        upper(trim(op, ' ')) AS op,
        timezone('UTC', _ingested_at) AS _ingested_at)
    FROM customers_cdc
)
