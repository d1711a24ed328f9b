SELECT coalesce(nullif(concat_ws(',',
        CASE grouping(region) WHEN 0 THEN 'region' END,
        CASE grouping(segment) WHEN 0 THEN 'segment' END,
        CASE grouping(plan_name) WHEN 0 THEN 'plan_name' END), ''), 'total') AS grain,
    region, segment, plan_name,
    count(DISTINCT customer_id) AS customer_count,
    count(DISTINCT customer_id) FILTER (subscription_status = 'ACTIVE') AS active_subscribers,
    sum(monthly_fee) FILTER (subscription_status = 'ACTIVE') AS monthly_recurring_revenue,
    avg(monthly_fee) FILTER (subscription_status = 'ACTIVE') AS avg_monthly_fee
FROM {{customer_360}}
GROUP BY CUBE (region, segment, plan_name)
