SELECT feed, invoice_id, payment_id, customer_id, invoice_date, payment_time, amount, status,
    _rescued_data, _source_file, _ingested_at, reject_reason
FROM (
    SELECT 'invoices' AS feed, *, 'Invalid invoice: ' || concat_ws(', ',
        if(invoice_id NOTNULL, NULL, 'invoice_id'), if(customer_id NOTNULL, NULL, 'customer_id'),
        if(invoice_date NOTNULL, NULL, 'invoice_date'), if(status NOTNULL, NULL, 'status'),
        if(amount >= 0, NULL, 'amount')) AS reject_reason
    FROM {{judged_invoices}}
    UNION ALL BY NAME
    SELECT 'payments' AS feed, *, 'Invalid payment: ' || concat_ws(', ',
        if(payment_id NOTNULL, NULL, 'payment_id'), if(invoice_id NOTNULL, NULL, 'invoice_id'),
        if(customer_id NOTNULL, NULL, 'customer_id'), if(payment_time NOTNULL, NULL, 'payment_time'),
        if(amount >= 0, NULL, 'amount'),
        if(status IN ('SUCCESS', 'FAILED', 'PENDING'), NULL, 'status')) AS reject_reason
    FROM {{judged_payments}}
)
WHERE NOT valid
