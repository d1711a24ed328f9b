SELECT usage_date, count(DISTINCT customer_id) AS customer_count,
    min(event_time) AS first_event, max(event_time) AS last_event, count(*) AS event_count,
    sum(bytes_up)::BIGINT AS bytes_up, sum(bytes_down)::BIGINT AS bytes_down,
    sum(duration_seconds)::BIGINT AS duration_seconds
FROM {{usage_facts}}
GROUP BY usage_date
