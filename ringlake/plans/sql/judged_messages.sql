-- Every broker message, parsed, and whether it is valid. Of repeated members the last counts.
WITH objects AS (
    SELECT *, CASE WHEN try(json_type(decode(kafka_value))) = 'OBJECT'
        THEN decode(kafka_value) ELSE '{}' END AS body
    FROM usage_messages
), members AS (
    SELECT *, list_reverse(json_keys(body)) AS names, list_reverse(body -> '$.*') AS sent
    FROM objects
), fields AS (
    SELECT *,
        list_transform(['event_id', 'event_time', 'customer_id', 'tower_id', 'event_type'],
            lambda name: sent[list_position(names, name)] ->> '$') AS texts,
        list_transform(['bytes_up', 'bytes_down', 'duration_seconds'],
            lambda name: coalesce(TRY_CAST(
                regexp_extract(sent[list_position(names, name)], '^-?\d+$') AS BIGINT), 0)
        ) AS counters
    FROM members
)
SELECT texts[1] AS event_id,
    timezone('UTC', TRY_CAST(texts[2] AS TIMESTAMPTZ)) AS event_time,
    texts[3] AS customer_id, texts[4] AS tower_id, upper(trim(texts[5], ' ')) AS event_type,
    counters[1] AS bytes_up, counters[2] AS bytes_down, counters[3] AS duration_seconds,
    timezone('UTC', kafka_timestamp) AS kafka_timestamp, kafka_partition, kafka_offset,
    (list_count(texts) = 5 AND event_time IS NOT NULL AND list_min(counters) >= 0
     AND event_type IN ('DATA', 'VOICE', 'SMS')) IS TRUE AS valid
FROM fields
