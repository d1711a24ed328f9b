SELECT customer_id, customer_name, email, region, segment, subscription_id,
    status AS subscription_status, listed.*
FROM {{customer_current}}
LEFT JOIN {{subscription_current}} held USING (customer_id)
LEFT JOIN ref_plans listed ON listed.plan_id = held.plan_id
