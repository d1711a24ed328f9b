SELECT event_id, event_time, customer_id, event_name,
    payload_json ->> '$.channel' AS channel,
    payload_json ->> '$.device.id' AS device_id,
    payload_json ->> '$.campaign.id' AS campaign_id,
    payload_json ->> '$.campaign.source' AS campaign_source,
    payload_json ->> '$.geo.city' AS city,
    payload_json ->> '$.geo.region' AS geo_region,
    payload_json ->> '$.trials[0].name' AS first_trial,
    TRY_CAST(regexp_extract(payload_json ->> '$.geo.accuracy_m', '^[-+.eE\d\s]+$') AS DOUBLE)
        AS accuracy_m
FROM {{digital_events_clean}}
