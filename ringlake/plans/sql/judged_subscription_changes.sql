-- Every subscription change, typed, and whether it is valid.
SELECT *,
    (_rescued_data IS NULL AND sequence > 0
     AND list_count([event_id, subscription_id, customer_id, effective_at::VARCHAR]) = 4
     AND CASE op
         WHEN 'D' THEN true
         WHEN 'U' THEN plan_id IS NOT NULL AND status IN ('ACTIVE', 'SUSPENDED', 'CANCELLED')
     END) IS TRUE AS valid
FROM (
    SELECT * REPLACE (
        timezone('UTC', TRY_CAST(effective_at AS TIMESTAMPTZ)) AS effective_at,
        upper(trim(status, ' ')) AS status,
        upper(trim(op, ' ')) AS op,
        timezone('UTC', _ingested_at) AS _ingested_at)
    FROM subscriptions_cdc
)
