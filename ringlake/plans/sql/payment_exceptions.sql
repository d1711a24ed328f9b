SELECT payment_id, reason, invoice_id, customer_id, payment_time, amount
FROM (
    SELECT p.*, unnest([
        CASE WHEN i.invoice_id IS NULL THEN 'NO_INVOICE' END,
        CASE WHEN p.customer_id <> i.customer_id THEN 'OTHER_CUSTOMER' END,
        CASE WHEN payment_time::DATE < invoice_date THEN 'BEFORE_INVOICE' END,
        CASE WHEN payment_time > settled_at THEN 'AFTER_SETTLEMENT' END]) AS reason
    FROM {{successful_payments}} p LEFT JOIN {{invoice_settlement}} i ON i.invoice_id = p.invoice_id
)
WHERE reason IS NOT NULL
