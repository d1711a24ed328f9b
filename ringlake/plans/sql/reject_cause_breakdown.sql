WITH checks AS (
    SELECT 'valid_customer_cdc_envelope' AS rule_name, MAP {
        '_rescued_data': _rescued_data IS NULL, 'event_id': event_id NOTNULL,
        'customer_id': customer_id NOTNULL, 'sequence': sequence > 0,
        'effective_at': effective_at NOTNULL, 'op': op IN ('U', 'D'),
        'customer_name': op = 'D' OR customer_name NOTNULL, 'region': op = 'D' OR region NOTNULL,
        'segment': op = 'D' OR segment NOTNULL,
        'email': op = 'D'
            OR regexp_full_match(email, '[^@[:space:]]+@[^@[:space:]]+\.[^@[:space:]]+')
    } AS outcomes FROM {{judged_customer_changes}}
    UNION ALL
    SELECT 'valid_subscription_cdc_envelope', MAP {
        '_rescued_data': _rescued_data IS NULL, 'event_id': event_id NOTNULL,
        'subscription_id': subscription_id NOTNULL, 'customer_id': customer_id NOTNULL,
        'sequence': sequence > 0, 'effective_at': effective_at NOTNULL, 'op': op IN ('U', 'D'),
        'plan_id': op = 'D' OR plan_id NOTNULL,
        'status': op = 'D' OR status IN ('ACTIVE', 'SUSPENDED', 'CANCELLED')
    } FROM {{judged_subscription_changes}}
    UNION ALL
    SELECT 'valid_invoice', MAP {
        'invoice_id': invoice_id NOTNULL, 'customer_id': customer_id NOTNULL,
        'invoice_date': invoice_date NOTNULL, 'amount': amount >= 0, 'status': status NOTNULL
    } FROM {{judged_invoices}}
    UNION ALL
    SELECT 'valid_payment', MAP {
        'payment_id': payment_id NOTNULL, 'invoice_id': invoice_id NOTNULL,
        'customer_id': customer_id NOTNULL, 'payment_time': payment_time NOTNULL,
        'amount': amount >= 0, 'status': status IN ('SUCCESS', 'FAILED', 'PENDING')
    } FROM {{judged_payments}}
    UNION ALL
    SELECT rule_name, MAP {
        '_rescued_data': _rescued_data IS NULL, 'event_id': event_id NOTNULL,
        'event_time': event_time NOTNULL, 'customer_id': customer_id NOTNULL,
        'tower_id': tower_id NOTNULL, 'event_type': event_type IN ('DATA', 'VOICE', 'SMS'),
        'bytes_up': (bytes_up < 0) IS NOT TRUE, 'bytes_down': (bytes_down < 0) IS NOT TRUE,
        'duration_seconds': (duration_seconds < 0) IS NOT TRUE
    } FROM (
        SELECT 'valid_usage_event' AS rule_name, * FROM {{judged_usage}}
        UNION ALL BY NAME
        SELECT 'valid_realtime_usage_event' AS rule_name, * FROM {{judged_messages}}
    )
    UNION ALL
    SELECT 'valid_digital_event', MAP {
        'event_id': event_id NOTNULL, 'event_time': event_time NOTNULL,
        'customer_id': customer_id NOTNULL, 'event_name': event_name NOTNULL
    } FROM {{judged_digital_lines}}
), failures AS (
    SELECT rule_name,
        list_filter(map_keys(outcomes), lambda name: outcomes[name] IS NOT TRUE) AS causes
    FROM checks
)
SELECT rule_name, column_name, count(*) AS failed_rows,
    count(*) FILTER (len(causes) = 1) AS sole_cause_rows
FROM (SELECT *, unnest(causes) AS column_name FROM failures)
GROUP BY ALL
