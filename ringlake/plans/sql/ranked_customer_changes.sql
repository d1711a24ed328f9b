-- The valid customer changes. Within a customer, the one with the lowest precedence number wins.
SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY sequence DESC, event_id DESC, effective_at DESC, op DESC, customer_name DESC,
        email DESC, region DESC, segment DESC) AS precedence
FROM {{customer_changes_valid}}
