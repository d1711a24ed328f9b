SELECT * EXCLUDE (subscription_id, plan_id) REPLACE ('***MASKED***' AS email)
FROM {{customer_360}}
ORDER BY customer_id
