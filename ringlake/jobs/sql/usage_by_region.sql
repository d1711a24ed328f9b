SELECT usage_date, region, event_type, count(*) AS event_count,
    sum(bytes_up)::BIGINT AS bytes_up, sum(bytes_down)::BIGINT AS bytes_down,
    sum(duration_seconds)::BIGINT AS duration_seconds
FROM {{usage_facts}} LEFT JOIN {{customer_current}} USING (customer_id)
GROUP BY ALL
