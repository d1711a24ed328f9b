SELECT count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (subscription_status = 'ACTIVE') AS active_subscribers,
    sum(monthly_fee) FILTER (subscription_status = 'ACTIVE') AS monthly_revenue,
    avg(monthly_fee) FILTER (subscription_status = 'ACTIVE') AS avg_monthly_fee
FROM {{customer_360}}
