WITH judged AS (
    SELECT event_id, u.customer_id, event_time, bytes, duration_seconds,
        list(status) FILTER ((valid_to > event_time) IS NOT FALSE) AS covering,
        count(status) AS started
    FROM {{usage_facts}} u LEFT JOIN {{subscription_periods}} p
        ON p.customer_id = u.customer_id AND valid_from <= event_time
    GROUP BY ALL
)
SELECT customer_id,
    CASE WHEN list_contains(covering, 'SUSPENDED') THEN 'SUSPENDED'
        WHEN started > 0 THEN 'ENDED' ELSE 'NEVER_STARTED' END AS reason,
    count(*) AS event_count, sum(bytes)::BIGINT AS total_bytes,
    coalesce(sum(duration_seconds), 0)::BIGINT AS duration_seconds,
    min(event_time) AS first_event, max(event_time) AS last_event
FROM judged
WHERE list_contains(covering, 'ACTIVE') IS NOT TRUE
GROUP BY ALL
