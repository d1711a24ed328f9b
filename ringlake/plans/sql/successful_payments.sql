SELECT DISTINCT ON (payment_id) payment_id, invoice_id, customer_id, payment_time, amount
FROM {{payments_valid}}
WHERE status = 'SUCCESS'
ORDER BY payment_id, payment_time, amount, invoice_id, customer_id
