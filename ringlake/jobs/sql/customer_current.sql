SELECT event_id, customer_id, sequence, effective_at, customer_name, email, region, segment
FROM {{ranked_customer_changes}}
WHERE precedence = 1 AND op = 'U'
