WITH changes AS (
    SELECT 'customers_cdc' AS feed, customer_id AS id, sequence, event_id, _ingested_at
    FROM {{customer_changes_valid}}
    UNION ALL
    SELECT 'subscriptions_cdc', subscription_id, sequence, event_id, _ingested_at
    FROM {{subscription_changes_valid}}
)
SELECT feed, _ingested_at::DATE AS arrival_date, count(*) AS change_count,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM changes o WHERE o.feed = c.feed AND o.id = c.id
            AND o._ingested_at < c._ingested_at AND o.sequence > c.sequence)) AS out_of_order_count,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM changes o WHERE o.feed = c.feed AND o.id = c.id AND o.sequence = c.sequence
            AND o._ingested_at < c._ingested_at AND o.event_id = c.event_id)) AS resent_count,
    count(*) FILTER (EXISTS (
        SELECT 1 FROM changes o WHERE o.feed = c.feed AND o.id = c.id AND o.sequence = c.sequence
            AND o.event_id <> c.event_id)) AS conflict_count
FROM changes c
GROUP BY feed, arrival_date
