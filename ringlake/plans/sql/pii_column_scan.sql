WITH cells AS (
    SELECT 'customers_cdc' AS table_name, column_name, text FROM customers_cdc
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (sequence, _ingested_at))))
    UNION ALL
    SELECT 'subscriptions_cdc', column_name, text FROM subscriptions_cdc
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (sequence, _ingested_at))))
    UNION ALL
    SELECT 'invoices', column_name, text FROM invoices
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (amount, _ingested_at))))
    UNION ALL
    SELECT 'payments', column_name, text FROM payments
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (amount, _ingested_at))))
    UNION ALL
    SELECT 'usage_events', column_name, text FROM usage_events
    UNPIVOT (text FOR column_name IN (
        COLUMNS(* EXCLUDE (bytes_up, bytes_down, duration_seconds, _ingested_at))))
    UNION ALL
    SELECT 'digital_lines', column_name, text FROM digital_lines
    UNPIVOT (text FOR column_name IN (raw_line, _source_file))
)
SELECT table_name, column_name, count(text) AS filled_count,
    count(*) FILTER (regexp_matches(text, '[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2}'))
        AS email_count,
    (table_name, column_name) = ('customers_cdc', 'email') AS tagged,
    email_count > 0 AND NOT tagged AS exposed
FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
WHERE data_type = 'VARCHAR' AND table_name IN
    ('customers_cdc', 'subscriptions_cdc', 'invoices', 'payments', 'usage_events', 'digital_lines')
GROUP BY table_name, column_name
