WITH counts AS (
    SELECT tower_id, usage_date, count(*) AS events FROM {{usage_facts}} GROUP BY ALL
), grid AS (
    SELECT tower_id, unnest((
        SELECT generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY) FROM counts
    ))::DATE AS usage_date
    FROM (SELECT DISTINCT tower_id FROM counts)
), judged AS (
    SELECT tower_id, usage_date, coalesce(events, 0) AS event_count,
        count(*) OVER weeks AS days, sum(event_count) OVER weeks AS total,
        sum(event_count * event_count) OVER weeks AS squares,
        stddev_pop(event_count) OVER weeks AS baseline_stddev
    FROM grid LEFT JOIN counts USING (tower_id, usage_date)
    WINDOW weeks AS (
        PARTITION BY tower_id ORDER BY usage_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT tower_id, usage_date, event_count, total / 28 AS baseline_mean, baseline_stddev,
    if(28 * event_count > total, 'HIGH', 'LOW') AS direction
FROM judged
WHERE days = 28 AND abs(28 * event_count - total) >= 3 * 28
    AND (28 * event_count - total) * (28 * event_count - total) > 9 * (28 * squares - total * total)
