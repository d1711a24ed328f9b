WITH paid AS (
    SELECT invoice_id, sum(amount) AS paid FROM {{successful_payments}}
    WHERE payment_time::DATE <= DATE '2025-12-31' GROUP BY ALL
), owing AS (
    SELECT customer_id, amount - coalesce(paid, 0) AS owed, DATE '2025-12-31' - invoice_date AS age
    FROM {{latest_invoices}} LEFT JOIN paid USING (invoice_id)
)
SELECT region, segment,
    CASE WHEN age > 90 THEN '91+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
        ELSE '0-30' END AS age_bucket,
    count(*) AS invoice_count, count(DISTINCT customer_id) AS customer_count,
    sum(owed)::DECIMAL(28, 2) AS open_amount
FROM owing LEFT JOIN {{customer_current}} USING (customer_id)
WHERE owed > 0 AND age >= 0
GROUP BY ALL
