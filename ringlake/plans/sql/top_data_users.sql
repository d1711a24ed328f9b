SELECT month_start, region,
    (row_number() OVER (market ORDER BY total_bytes DESC, customer_id))::INT AS usage_rank,
    customer_id, total_bytes,
    total_bytes / nullif(sum(total_bytes) OVER market, 0) AS traffic_share
FROM (
    SELECT month_start, region, customer_id, sum(bytes)::BIGINT AS total_bytes
    FROM {{usage_facts}} LEFT JOIN {{customer_current}} USING (customer_id)
    WHERE event_type = 'DATA' GROUP BY ALL
)
WINDOW market AS (PARTITION BY month_start, region)
QUALIFY usage_rank <= 10
