WITH touches AS (
    SELECT * FROM {{digital_payload_extract}} WHERE campaign_id IS NOT NULL
), activations AS (
    SELECT DISTINCT ON (subscription_id) * FROM {{subscription_periods}}
    WHERE status = 'ACTIVE' ORDER BY subscription_id, valid_from
), credited AS (
    SELECT DISTINCT ON (subscription_id) campaign_id, fee
    FROM activations a
    JOIN touches t ON t.customer_id = a.customer_id
        AND event_time BETWEEN valid_from - INTERVAL 168 HOUR AND valid_from
    LEFT JOIN {{plan_terms}} USING (plan_id)
    ORDER BY subscription_id, event_time DESC, event_id DESC
)
SELECT campaign_id, count(*) AS touch_count, count(DISTINCT customer_id) AS customers_reached,
    (SELECT count(*) FROM credited c WHERE c.campaign_id = t.campaign_id) AS activations,
    (SELECT coalesce(sum(fee), 0) FROM credited c WHERE c.campaign_id = t.campaign_id)
        ::DECIMAL(28, 2) AS activated_mrr
FROM touches t
GROUP BY campaign_id
