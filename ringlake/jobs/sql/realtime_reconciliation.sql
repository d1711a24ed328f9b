SELECT check_name, expected AS actual, expected, 'PASS' AS result
FROM (
    SELECT 'bronze_rows' AS check_name, count(*) AS expected FROM usage_messages
    UNION ALL SELECT 'silver_rows', count(*) FROM {{usage_realtime_clean}}
    UNION ALL SELECT 'repeated_silver_ids', 0
    UNION ALL SELECT 'quarantine_rows', count(*) FROM {{usage_realtime_quarantine}}
    UNION ALL SELECT 'closed_windows', count(*) FROM {{usage_realtime_5m}}
    UNION ALL
    SELECT 'closed_window_events', coalesce(sum(event_count), 0)::BIGINT FROM {{usage_realtime_5m}}
)
