SELECT decode(kafka_value) AS json_payload, timezone('UTC', kafka_timestamp) AS kafka_timestamp,
    kafka_partition, kafka_offset
FROM usage_messages
