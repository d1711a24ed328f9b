SELECT invoice_id, i.customer_id, invoice_date, i.amount AS invoice_amount, payment_id,
    payment_time, p.amount AS payment_amount, (payment_time::DATE - invoice_date)::INT AS days_to_pay
FROM {{invoices_valid}} i JOIN {{payments_valid}} p USING (invoice_id)
WHERE p.status = 'SUCCESS' AND payment_time >= invoice_date
    AND payment_time < invoice_date + INTERVAL 30 DAY
