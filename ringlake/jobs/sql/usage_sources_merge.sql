WITH filed AS (
    SELECT * REPLACE (coalesce(bytes_up, 0) AS bytes_up, coalesce(bytes_down, 0) AS bytes_down,
        coalesce(duration_seconds, 0) AS duration_seconds)
    FROM {{usage_events_clean}}
), live AS (
    SELECT * EXCLUDE (kafka_timestamp, kafka_partition, kafka_offset) FROM {{usage_realtime_clean}}
)
SELECT *, if(event_id IN (SELECT event_id FROM live), 'BOTH', 'FILE') AS seen_in,
    event_id IN (SELECT event_id FROM (FROM live EXCEPT FROM filed)) AS differs
FROM filed
UNION ALL
SELECT *, 'REALTIME', false FROM live ANTI JOIN filed USING (event_id)
