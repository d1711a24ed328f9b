-- The valid subscription changes. Within a subscription, the lowest precedence number wins.
SELECT *, row_number() OVER (
    PARTITION BY subscription_id
    ORDER BY sequence DESC, event_id DESC, effective_at DESC, op DESC, customer_id DESC,
        plan_id DESC, status DESC) AS precedence
FROM {{subscription_changes_valid}}
