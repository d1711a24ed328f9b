SELECT event_id, subscription_id, customer_id, sequence, effective_at, plan_id, status
FROM {{ranked_subscription_changes}}
WHERE precedence = 1 AND op = 'U'
