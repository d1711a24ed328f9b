-- Every invoice row, typed, and whether it is valid.
SELECT *,
    (list_count([invoice_id, customer_id, invoice_date::VARCHAR, status]) = 4
     AND amount >= 0) IS TRUE AS valid
FROM (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(invoice_date, '^(\d{4}-\d\d-\d\d)($|[T ])', 1) AS DATE)
            AS invoice_date,
        TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) AS amount,
        upper(trim(status, ' ')) AS status,
        timezone('UTC', _ingested_at) AS _ingested_at)
    FROM invoices
)
