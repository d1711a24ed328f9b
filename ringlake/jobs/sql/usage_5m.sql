WITH clean AS {{usage_events_clean}}
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end, event_type, count(*) AS event_count,
    sum(bytes_up)::BIGINT AS bytes_up, sum(bytes_down)::BIGINT AS bytes_down,
    sum(duration_seconds)::BIGINT AS duration_seconds
FROM clean
GROUP BY window_start, event_type
HAVING window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM clean)
