SELECT customer_id, region, segment,
    coalesce(held.subscriptions, 0) AS active_subscriptions,
    coalesce(fees.revenue, 0) AS monthly_revenue,
    coalesce(bills.invoices, 0) AS invoice_count,
    coalesce(bills.balance, 0)::DECIMAL(28, 2) AS balance,
    coalesce(traffic.events, 0) AS usage_event_count,
    coalesce(traffic.bytes, 0)::BIGINT AS total_bytes,
    traffic.latest AS last_usage_at,
    coalesce(visits.events, 0) AS digital_event_count,
    visits.latest AS last_digital_event
FROM {{customer_current}}
LEFT JOIN (
    SELECT customer_id, count(*) AS subscriptions FROM {{subscription_current}}
    WHERE status = 'ACTIVE' GROUP BY ALL
) held USING (customer_id)
LEFT JOIN (
    SELECT customer_id, sum(monthly_fee) AS revenue FROM {{customer_360}}
    WHERE subscription_status = 'ACTIVE' GROUP BY ALL
) fees USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS invoices, sum(balance) AS balance
    FROM {{invoice_settlement}} GROUP BY ALL
) bills USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS events, sum(bytes) AS bytes, max(event_time) AS latest
    FROM {{usage_facts}} GROUP BY ALL
) traffic USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS events, last(event_name ORDER BY event_time, event_id) AS latest
    FROM {{digital_events_clean}} GROUP BY ALL
) visits USING (customer_id)
