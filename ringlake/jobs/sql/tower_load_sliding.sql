WITH clean AS {{usage_realtime_clean}}, placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5, 10]))
        AS window_start
    FROM clean
)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, tower_id,
    count(*) AS event_count, sum(bytes_up + bytes_down)::BIGINT AS total_bytes,
    sum(if(event_type = 'VOICE', duration_seconds, 0))::BIGINT AS voice_seconds
FROM placed
GROUP BY window_start, tower_id
HAVING window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM clean)
