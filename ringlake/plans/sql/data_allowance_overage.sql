WITH used AS (
    SELECT customer_id, month_start, sum(bytes)::BIGINT AS used_bytes
    FROM {{usage_facts}} WHERE event_type = 'DATA' GROUP BY ALL
), held AS (
    SELECT u.customer_id, month_start, subscription_id, max(allowance) AS greatest_allowance,
        bool_or(allowance IS NULL) AS uncapped
    FROM used u
    JOIN {{subscription_periods}} p ON p.customer_id = u.customer_id AND status = 'ACTIVE'
        AND valid_from < month_start + INTERVAL 1 MONTH AND (valid_to > month_start) IS NOT FALSE
    LEFT JOIN {{plan_terms}} USING (plan_id)
    GROUP BY ALL
)
SELECT customer_id, month_start, used_bytes,
    if(bool_or(uncapped), NULL, coalesce(sum(greatest_allowance), 0))::BIGINT AS allowance_bytes,
    greatest(used_bytes - allowance_bytes, 0) AS overage_bytes
FROM used LEFT JOIN held USING (customer_id, month_start)
GROUP BY customer_id, month_start, used_bytes
