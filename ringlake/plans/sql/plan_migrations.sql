WITH periods AS {{subscription_periods}}, terms AS {{plan_terms}}
SELECT date_trunc('month', a.valid_to)::DATE AS month_start,
    a.plan_id AS from_plan_id, b.plan_id AS to_plan_id, count(*) AS move_count,
    count(DISTINCT a.subscription_id) AS subscription_count,
    (new_terms.fee - old_terms.fee)::DECIMAL(28, 2) AS fee_change
FROM periods a
JOIN periods b
    ON b.subscription_id = a.subscription_id AND b.valid_from = a.valid_to AND b.plan_id <> a.plan_id
LEFT JOIN terms old_terms ON old_terms.plan_id = a.plan_id
LEFT JOIN terms new_terms ON new_terms.plan_id = b.plan_id
GROUP BY ALL
