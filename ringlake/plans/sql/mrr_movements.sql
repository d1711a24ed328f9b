WITH periods AS {{subscription_periods}}, months AS (
    SELECT unnest(generate_series(date_trunc('month', min(valid_from)),
        date_trunc('month', max(greatest(valid_from, valid_to))), INTERVAL 1 MONTH)) AS opens
    FROM periods
), customers AS (
    SELECT opens, customer_id,
        coalesce(sum(fee) FILTER (valid_from <= opens AND (valid_to > opens) IS NOT FALSE), 0)
            AS was,
        coalesce(sum(fee) FILTER ((valid_to > opens + INTERVAL 1 MONTH) IS NOT FALSE), 0) AS now
    FROM months
    LEFT JOIN periods ON status = 'ACTIVE' AND valid_from <= opens + INTERVAL 1 MONTH
    LEFT JOIN {{plan_terms}} USING (plan_id)
    GROUP BY ALL
)
SELECT opens::DATE AS month_start,
    sum(was)::DECIMAL(28, 2) AS opening_mrr,
    sum(if(was = 0, now, 0))::DECIMAL(28, 2) AS new_mrr,
    sum(if(was <> 0 AND now <> 0 AND now > was, now - was, 0))::DECIMAL(28, 2) AS expansion_mrr,
    sum(if(was <> 0 AND now <> 0 AND now < was, was - now, 0))::DECIMAL(28, 2) AS contraction_mrr,
    sum(if(now = 0, was, 0))::DECIMAL(28, 2) AS churned_mrr,
    sum(now)::DECIMAL(28, 2) AS closing_mrr
FROM customers
GROUP BY ALL
