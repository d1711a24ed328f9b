SELECT event_id, event_time, customer_id, event_name, payload IS NOT NULL AS has_payload,
    payload::VARCHAR AS payload_json
FROM {{judged_digital_lines}}
QUALIFY valid
    AND row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at, event_time, raw_line) = 1
