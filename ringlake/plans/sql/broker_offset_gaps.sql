SELECT kafka_partition, kafka_offset + 1 AS first_missing,
    lead(kafka_offset) OVER log - 1 AS last_missing,
    lead(kafka_offset) OVER log - kafka_offset - 1 AS missing_count,
    timezone('UTC', kafka_timestamp) AS time_before,
    timezone('UTC', lead(kafka_timestamp) OVER log) AS time_after
FROM usage_messages
WINDOW log AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
QUALIFY missing_count > 0
