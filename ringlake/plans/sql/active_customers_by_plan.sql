SELECT plan_name, customer_id, customer_name, count(*) AS active_rows
FROM {{customer_360_safe}}
WHERE subscription_status = 'ACTIVE'
GROUP BY ALL
