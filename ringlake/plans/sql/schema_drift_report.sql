WITH rescued AS (
    SELECT 'customers_cdc' AS feed, COLUMNS('^_') FROM customers_cdc
    UNION ALL SELECT 'subscriptions_cdc', COLUMNS('^_') FROM subscriptions_cdc
    UNION ALL SELECT 'invoices', COLUMNS('^_') FROM invoices
    UNION ALL SELECT 'payments', COLUMNS('^_') FROM payments
    UNION ALL SELECT 'usage_events', COLUMNS('^_') FROM usage_events
), findings AS (
    SELECT *, unnest(CASE WHEN try(json_type(_rescued_data)) = 'OBJECT'
        THEN list_distinct(json_keys(_rescued_data)) ELSE [NULL] END) AS member
    FROM rescued WHERE _rescued_data IS NOT NULL
)
SELECT feed,
    CASE WHEN member IS NULL THEN 'MALFORMED' WHEN column_name[1] <> '_' THEN 'MISTYPED'
        ELSE 'UNDECLARED' END AS kind,
    coalesce(member, '') AS field_name, count(*) AS row_count,
    count(DISTINCT _source_file) AS file_count,
    timezone('UTC', min(_ingested_at)) AS first_seen, timezone('UTC', max(_ingested_at)) AS last_seen
FROM findings LEFT JOIN information_schema.columns ON table_name = feed AND column_name = member
GROUP BY ALL
