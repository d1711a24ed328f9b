WITH steps AS (
    SELECT *, lag(op) OVER log AS op_before, lead(op) OVER log AS op_after,
        lead(sequence) OVER log AS sequence_after
    FROM {{customer_steps}}
    WINDOW log AS (PARTITION BY customer_id ORDER BY sequence)
)
SELECT * EXCLUDE (op, op_before, op_after, sequence_after),
    CASE op_before WHEN 'U' THEN 'update_postimage' ELSE 'insert' END AS change_type,
    sequence AS commit_version
FROM steps WHERE op = 'U'
UNION ALL
SELECT * EXCLUDE (op, op_before, op_after, sequence_after),
    CASE op_after WHEN 'U' THEN 'update_preimage' ELSE 'delete' END, sequence_after
FROM steps WHERE op = 'U' AND op_after IS NOT NULL
