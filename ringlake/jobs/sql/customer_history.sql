WITH steps AS {{customer_steps}}, bounded AS (
    SELECT *, (
        SELECT min(sequence) FROM steps later
        WHERE later.customer_id = s.customer_id AND later.sequence > s.sequence
            AND (later.op = 'D' OR later.region <> s.region OR later.segment <> s.segment)
    ) AS ends
    FROM steps s WHERE op = 'U'
)
SELECT * EXCLUDE (op, ends), min(sequence) OVER version AS start_sequence, ends AS end_sequence
FROM bounded
WINDOW version AS (PARTITION BY customer_id, ends)
QUALIFY sequence = max(sequence) OVER version
