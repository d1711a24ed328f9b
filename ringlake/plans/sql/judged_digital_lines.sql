-- Every app or web event line, parsed, and whether it is valid. A repeated member spoils a line.
WITH readable AS (
    SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line END AS body FROM digital_lines
), parsed AS (
    SELECT *, CASE WHEN NOT EXISTS (
        SELECT 1 FROM json_tree(body) GROUP BY parent, key HAVING count(*) > 1
    ) THEN body END AS event
    FROM readable
)
SELECT event ->> '$.event_id' AS event_id,
    timezone('UTC', TRY_CAST(event ->> '$.event_time' AS TIMESTAMPTZ)) AS event_time,
    event ->> '$.customer_id' AS customer_id,
    event ->> '$.event_name' AS event_name,
    event IS NOT NULL AS is_json,
    nullif(event -> '$.payload', 'null') AS payload,
    raw_line, _source_file, timezone('UTC', _ingested_at) AS _ingested_at,
    list_count([event_id, event_time::VARCHAR, customer_id, event_name]) = 4 AS valid
FROM parsed
