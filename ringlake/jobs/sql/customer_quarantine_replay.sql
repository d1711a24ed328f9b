WITH stored AS {{customer_current}}, replayed AS (
    WITH customers_cdc AS (SELECT * REPLACE (NULL::VARCHAR AS _rescued_data) FROM customers_cdc)
    FROM {{customer_current}}
)
SELECT *, false AS from_replay FROM (FROM replayed INTERSECT FROM stored)
UNION ALL
SELECT *, true FROM (FROM replayed EXCEPT FROM stored)
