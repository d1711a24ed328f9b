WITH clean AS {{digital_events_clean}}, marked AS (
    SELECT *, (event_time <= INTERVAL 30 MINUTE + lag(event_time) OVER (
        PARTITION BY customer_id ORDER BY event_time, event_id)) IS NOT TRUE AS opens
    FROM clean
), numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY customer_id ORDER BY event_time, event_id) AS visit
    FROM marked
)
SELECT customer_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS event_count, first(event_name ORDER BY event_time, event_id) AS entry_event,
    last(event_name ORDER BY event_time, event_id) AS exit_event,
    bool_or(event_name = 'order_done') AS has_order
FROM numbered
GROUP BY customer_id, visit
HAVING session_end + INTERVAL 30 MINUTE <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM clean)
