WITH allowances AS (
    SELECT customer_id, sum(allowance)::BIGINT AS allowance_bytes
    FROM {{subscription_current}} LEFT JOIN {{plan_terms}} USING (plan_id)
    WHERE status = 'ACTIVE'
    GROUP BY ALL
    HAVING count(allowance) = count(*) AND allowance_bytes <> 0
), running AS (
    SELECT *, sum(bytes) OVER (PARTITION BY customer_id, month_start ORDER BY event_time, event_id)
        AS total
    FROM {{usage_facts}} JOIN allowances USING (customer_id)
    WHERE event_type = 'DATA'
)
SELECT DISTINCT ON (customer_id, month_start, threshold_pct) customer_id, month_start,
    threshold_pct, event_id, event_time, total::BIGINT AS used_bytes, allowance_bytes
FROM (SELECT *, unnest([80, 100]) AS threshold_pct FROM running)
WHERE 100 * total >= threshold_pct * allowance_bytes::HUGEINT
ORDER BY customer_id, month_start, threshold_pct, event_time, event_id
