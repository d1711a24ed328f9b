WITH placed AS (
    SELECT u.*, if(op = 'U', region, NULL) AS region, if(op = 'U', segment, NULL) AS segment
    FROM {{usage_facts}} u LEFT JOIN {{ranked_customer_changes}} c
        ON c.customer_id = u.customer_id AND c.effective_at <= u.event_time
    QUALIFY row_number() OVER (PARTITION BY u.event_id ORDER BY precedence) = 1
)
SELECT usage_date, region, segment, event_type, count(*) AS event_count,
    sum(bytes_up)::BIGINT AS bytes_up, sum(bytes_down)::BIGINT AS bytes_down,
    sum(duration_seconds)::BIGINT AS duration_seconds
FROM placed
GROUP BY ALL
