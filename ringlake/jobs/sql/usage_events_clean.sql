SELECT event_id, event_time, customer_id, tower_id, event_type, bytes_up, bytes_down,
    duration_seconds
FROM {{judged_usage}}
WHERE place = 1 AND valid
