SELECT region, count(DISTINCT customer_id) AS customers,
    sum(monthly_fee) FILTER (subscription_status = 'ACTIVE') AS monthly_revenue
FROM {{customer_360}}
GROUP BY region
ORDER BY monthly_revenue DESC NULLS LAST
