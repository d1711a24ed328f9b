-- Every payment row, typed, and whether it is valid.
SELECT *,
    (list_count([payment_id, invoice_id, customer_id, payment_time::VARCHAR]) = 4
     AND amount >= 0 AND status IN ('SUCCESS', 'FAILED', 'PENDING')) IS TRUE AS valid
FROM (
    SELECT * REPLACE (
        timezone('UTC', TRY_CAST(payment_time AS TIMESTAMPTZ)) AS payment_time,
        TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) AS amount,
        upper(trim(status, ' ')) AS status,
        timezone('UTC', _ingested_at) AS _ingested_at)
    FROM payments
)
