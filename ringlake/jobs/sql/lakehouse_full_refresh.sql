SELECT 'customers_cdc' AS dataset, 'bronze' AS layer, count(*) AS row_count FROM customers_cdc
UNION ALL SELECT 'subscriptions_cdc', 'bronze', count(*) FROM subscriptions_cdc
UNION ALL SELECT 'invoices', 'bronze', count(*) FROM invoices
UNION ALL SELECT 'payments', 'bronze', count(*) FROM payments
UNION ALL SELECT 'usage_events', 'bronze', count(*) FROM usage_events
UNION ALL SELECT 'digital_lines', 'bronze', count(*) FROM digital_lines
UNION ALL SELECT 'ref_regions', 'bronze', count(*) FROM ref_regions
UNION ALL SELECT 'ref_plans', 'bronze', count(*) FROM ref_plans
UNION ALL SELECT 'ref_cell_towers', 'bronze', count(*) FROM ref_cell_towers
UNION ALL SELECT 'customer_changes_valid', 'silver', count(*) FROM {{customer_changes_valid}}
UNION ALL SELECT 'subscription_changes_valid', 'silver', count(*) FROM {{subscription_changes_valid}}
UNION ALL SELECT 'customer_current', 'silver', count(*) FROM {{customer_current}}
UNION ALL SELECT 'customer_history', 'silver', count(*) FROM {{customer_history}}
UNION ALL SELECT 'subscription_current', 'silver', count(*) FROM {{subscription_current}}
UNION ALL SELECT 'invoices_valid', 'silver', count(*) FROM {{invoices_valid}}
UNION ALL SELECT 'payments_valid', 'silver', count(*) FROM {{payments_valid}}
UNION ALL SELECT 'usage_events_clean', 'silver', count(*) FROM {{usage_events_clean}}
UNION ALL SELECT 'digital_events_clean', 'silver', count(*) FROM {{digital_events_clean}}
UNION ALL SELECT 'customer_quarantine', 'ops', count(*) FROM {{customer_quarantine}}
UNION ALL SELECT 'subscription_quarantine', 'ops', count(*) FROM {{subscription_quarantine}}
UNION ALL SELECT 'usage_quarantine', 'ops', count(*) FROM {{usage_quarantine}}
UNION ALL SELECT 'digital_quarantine', 'ops', count(*) FROM {{digital_quarantine}}
UNION ALL SELECT 'customer_360', 'gold', count(*) FROM {{customer_360}}
UNION ALL SELECT 'billing_summary', 'gold', count(*) FROM {{billing_summary}}
UNION ALL SELECT 'usage_5m', 'gold', count(*) FROM {{usage_5m}}
UNION ALL SELECT 'usage_by_region', 'gold', count(*) FROM {{usage_by_region}}
