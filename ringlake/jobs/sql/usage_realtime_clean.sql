SELECT * EXCLUDE (valid)
FROM {{judged_messages}}
QUALIFY valid AND row_number() OVER (
    PARTITION BY event_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) = 1
