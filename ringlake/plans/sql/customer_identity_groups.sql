WITH RECURSIVE people AS (SELECT customer_id FROM {{customer_current}}), held AS (
    SELECT * FROM (
        SELECT customer_id, 'email ' || email AS identifier
        FROM {{customer_changes_valid}} WHERE op = 'U'
        UNION
        SELECT customer_id, 'device ' || device_id
        FROM {{digital_payload_extract}} WHERE device_id <> ''
    )
    WHERE customer_id IN (FROM people)
    QUALIFY count(*) OVER (PARTITION BY identifier) <= 20
), links AS MATERIALIZED (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM held a JOIN held b USING (identifier)
), reach AS (
    SELECT customer_id, customer_id AS reached FROM people
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
