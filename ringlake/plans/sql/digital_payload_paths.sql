WITH RECURSIVE nodes AS (
    SELECT event_id, event_time, '$' AS json_path, payload_json::JSON AS node
    FROM {{digital_events_clean}} WHERE has_payload
    UNION ALL
    SELECT event_id, event_time,
        json_path || coalesce('.' || unnest(json_keys(node)), '[]'),
        unnest(if(json_type(node) = 'OBJECT', json_extract(node, '$.*'), json_extract(node, '$[*]')))
    FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT json_path,
    CASE coalesce(json_type(node), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
        ELSE 'number' END AS value_type,
    count(DISTINCT event_id) AS event_count,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM nodes
GROUP BY ALL
