WITH erased AS (
    SELECT customer_id FROM {{customer_changes_valid}}
    EXCEPT SELECT customer_id FROM {{customer_current}}
), filed AS (
    SELECT 'customers_cdc' AS table_name, customer_id, 1 AS one FROM customers_cdc
    UNION ALL SELECT 'subscriptions_cdc', customer_id, 1 FROM subscriptions_cdc
    UNION ALL SELECT 'invoices', customer_id, 1 FROM invoices
    UNION ALL SELECT 'payments', customer_id, 1 FROM payments
    UNION ALL SELECT 'usage_events', customer_id, 1 FROM usage_events
    UNION ALL SELECT 'digital_lines', customer_id, 1 FROM {{judged_digital_lines}}
), names AS (
    SELECT unnest(['customers_cdc', 'subscriptions_cdc', 'invoices', 'payments', 'usage_events',
        'digital_lines']) AS table_name
)
SELECT table_name, count(one) AS rows_before, count(erased.customer_id) AS rows_erased,
    rows_before - rows_erased AS rows_after, count(DISTINCT erased.customer_id) AS customers_erased
FROM names LEFT JOIN filed USING (table_name)
LEFT JOIN erased ON erased.customer_id = filed.customer_id
GROUP BY table_name
