-- Every file-fed usage row, typed, with whether it is valid and its place among its id's rows.
WITH typed AS (
    SELECT * REPLACE (
        timezone('UTC', TRY_CAST(event_time AS TIMESTAMPTZ)) AS event_time,
        upper(trim(event_type, ' ')) AS event_type,
        timezone('UTC', _ingested_at) AS _ingested_at)
    FROM usage_events
), judged AS (
    SELECT *,
        (_rescued_data IS NULL
         AND list_count([event_id, event_time::VARCHAR, customer_id, tower_id]) = 4
         AND event_type IN ('DATA', 'VOICE', 'SMS')
         AND least(bytes_up, bytes_down, duration_seconds, 0) = 0) IS TRUE AS valid
    FROM typed
)
SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY _ingested_at, event_time, valid DESC, customer_id, tower_id, event_type,
        bytes_up, bytes_down, duration_seconds) AS place
FROM judged
