SELECT * EXCLUDE (email, subscription_id, plan_id) FROM {{customer_360}}
