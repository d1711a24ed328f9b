-- The clean usage events with their day, month and bytes.
SELECT *, event_time::DATE AS usage_date, date_trunc('month', event_time)::DATE AS month_start,
    coalesce(bytes_up, 0) + coalesce(bytes_down, 0) AS bytes
FROM {{usage_events_clean}}
