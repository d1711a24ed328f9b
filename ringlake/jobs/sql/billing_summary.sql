WITH collected AS (
    SELECT *, (
        SELECT coalesce(sum(p.amount), 0) FROM {{payments_valid}} p
        WHERE p.invoice_id = i.invoice_id AND p.status = 'SUCCESS'
    ) AS paid
    FROM {{invoices_valid}} i
)
SELECT invoice_date, count(DISTINCT invoice_id) AS invoice_count,
    sum(amount)::DECIMAL(28, 2) AS invoiced_amount, sum(paid) AS collected_amount,
    sum(amount - paid) AS outstanding_amount
FROM collected
GROUP BY invoice_date
