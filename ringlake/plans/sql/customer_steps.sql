-- One change per customer and sequence.
SELECT event_id, customer_id, sequence, effective_at, customer_name, email, region, segment, op
FROM {{ranked_customer_changes}}
QUALIFY precedence = min(precedence) OVER (PARTITION BY customer_id, sequence)
