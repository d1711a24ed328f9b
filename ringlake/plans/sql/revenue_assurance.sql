WITH billed AS (
    SELECT customer_id, date_trunc('month', invoice_date)::DATE AS month_start,
        sum(amount) AS total, count(*) AS bills
    FROM {{latest_invoices}} GROUP BY ALL
), due AS (
    SELECT customer_id, month_start, sum(fee) AS fees
    FROM (SELECT DISTINCT month_start FROM billed)
    JOIN {{subscription_periods}} ON status = 'ACTIVE' AND valid_from <= month_start
        AND (valid_to > month_start) IS NOT FALSE
    JOIN {{plan_terms}} USING (plan_id)
    GROUP BY ALL
)
SELECT customer_id, month_start,
    coalesce(fees, 0)::DECIMAL(28, 2) AS expected_amount,
    coalesce(total, 0)::DECIMAL(28, 2) AS billed_amount,
    coalesce(bills, 0) AS invoice_count,
    (billed_amount - expected_amount)::DECIMAL(28, 2) AS difference,
    CASE WHEN invoice_count = 0 THEN 'NOT_BILLED' WHEN expected_amount = 0 THEN 'NO_FEE_DUE'
        WHEN difference < 0 THEN 'UNDER' ELSE 'OVER' END AS finding
FROM billed FULL JOIN due USING (customer_id, month_start)
WHERE difference <> 0
