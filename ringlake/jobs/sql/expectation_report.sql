SELECT rule_name, arrival::DATE AS arrival_date, count(*) FILTER (valid) AS passed_rows,
    count(*) FILTER (NOT valid) AS failed_rows, failed_rows / count(*) AS failed_share
FROM (
    SELECT 'valid_customer_cdc_envelope' AS rule_name, _ingested_at AS arrival, valid
    FROM {{judged_customer_changes}}
    UNION ALL
    SELECT 'valid_subscription_cdc_envelope', _ingested_at, valid
    FROM {{judged_subscription_changes}}
    UNION ALL SELECT 'valid_invoice', _ingested_at, valid FROM {{judged_invoices}}
    UNION ALL SELECT 'valid_payment', _ingested_at, valid FROM {{judged_payments}}
    UNION ALL SELECT 'valid_usage_event', _ingested_at, valid FROM {{judged_usage}}
    UNION ALL SELECT 'valid_digital_event', _ingested_at, valid FROM {{judged_digital_lines}}
    UNION ALL SELECT 'valid_realtime_usage_event', kafka_timestamp, valid FROM {{judged_messages}}
)
GROUP BY rule_name, arrival_date
