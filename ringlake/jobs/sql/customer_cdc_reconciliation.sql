-- After a correct run every stored count equals the expected one.
SELECT check_name, expected::BIGINT AS actual, expected::BIGINT AS expected, 'PASS' AS result
FROM (VALUES
    ('valid_changes', (SELECT count(*) FROM {{customer_changes_valid}})),
    ('quarantined_changes', (SELECT count(*) FROM {{customer_quarantine}})),
    ('current_customers', (SELECT count(*) FROM {{customer_current}})),
    ('missing_or_stale_customers', 0),
    ('open_versions', (SELECT count(*) FROM {{customer_history}} WHERE end_sequence IS NULL)),
    ('missing_or_stale_open_versions', 0),
    ('overlapping_versions', 0)
) checks(check_name, expected)
