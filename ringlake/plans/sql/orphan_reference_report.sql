WITH people AS {{customer_current}}, held AS {{subscription_current}},
bills AS {{invoices_valid}}, attempts AS {{payments_valid}},
traffic AS {{usage_events_clean}}, visits AS {{digital_events_clean}}, checks AS (
    SELECT 'subscription_current' AS dataset, 'customer_id' AS column_name, count(*) AS checked_rows,
        list(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM people)) AS orphans
    FROM held
    UNION ALL
    SELECT 'invoices_valid', 'customer_id', count(*),
        list(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM people))
    FROM bills
    UNION ALL
    SELECT 'payments_valid', 'customer_id', count(*),
        list(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM people))
    FROM attempts
    UNION ALL
    SELECT 'usage_events_clean', 'customer_id', count(*),
        list(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM people))
    FROM traffic
    UNION ALL
    SELECT 'digital_events_clean', 'customer_id', count(*),
        list(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM people))
    FROM visits
    UNION ALL
    SELECT 'subscription_current', 'plan_id', count(*),
        list(plan_id) FILTER ((plan_id IN (SELECT plan_id FROM ref_plans)) IS NOT TRUE)
    FROM held
    UNION ALL
    SELECT 'usage_events_clean', 'tower_id', count(*),
        list(tower_id) FILTER ((tower_id IN (SELECT tower_id FROM ref_cell_towers)) IS NOT TRUE)
    FROM traffic
    UNION ALL
    SELECT 'payments_valid', 'invoice_id', count(*),
        list(invoice_id) FILTER (invoice_id NOT IN (SELECT invoice_id FROM bills))
    FROM attempts
)
SELECT dataset, column_name, checked_rows, coalesce(len(orphans), 0) AS orphan_rows,
    coalesce(list_unique(orphans), 0)::BIGINT AS orphan_values
FROM checks
