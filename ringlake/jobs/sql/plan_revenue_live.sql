SELECT plan_id, count(*) FILTER (status = 'ACTIVE') AS active_count,
    count(*) FILTER (status = 'SUSPENDED') AS suspended_count,
    count(*) FILTER (status = 'CANCELLED') AS cancelled_count,
    coalesce(sum(fee) FILTER (status = 'ACTIVE'), 0)::DECIMAL(28, 2) AS monthly_revenue
FROM {{subscription_current}} LEFT JOIN {{plan_terms}} USING (plan_id)
GROUP BY plan_id
