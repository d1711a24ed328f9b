WITH running AS (
    SELECT invoice_id, payment_time, amount AS paid,
        sum(amount) OVER (PARTITION BY invoice_id ORDER BY payment_time) AS paid_so_far
    FROM {{successful_payments}}
)
SELECT invoice_id, customer_id, invoice_date, amount,
    coalesce(sum(paid), 0)::DECIMAL(28, 2) AS paid_amount,
    (amount - paid_amount)::DECIMAL(28, 2) AS balance,
    min(payment_time) FILTER (paid_so_far >= amount) AS settled_at,
    CASE WHEN balance = 0 THEN 'PAID' WHEN balance < 0 THEN 'OVERPAID'
        WHEN paid_amount = 0 THEN 'UNPAID' ELSE 'PARTIAL' END AS settlement
FROM {{latest_invoices}} LEFT JOIN running USING (invoice_id)
GROUP BY invoice_id, customer_id, invoice_date, amount
