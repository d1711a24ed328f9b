WITH changes AS {{ranked_customer_changes}}, months AS (
    SELECT unnest(generate_series(date_trunc('month', min(effective_at)),
        date_trunc('month', max(effective_at)), INTERVAL 1 MONTH))::DATE AS month_start
    FROM changes
), present AS (
    SELECT month_start, customer_id, region, segment, true AS is_here
    FROM months JOIN changes ON effective_at < month_start + INTERVAL 1 MONTH
    QUALIFY precedence = min(precedence) OVER (PARTITION BY month_start, customer_id) AND op = 'U'
), past AS (
    SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, customer_id, region, segment,
        true AS was_here
    FROM present
)
SELECT month_start, region, segment, count(is_here) AS customer_count,
    count(*) FILTER (was_here IS NULL) AS entered_count,
    count(*) FILTER (is_here IS NULL) AS left_count
FROM present FULL JOIN past USING (month_start, customer_id, region, segment)
WHERE month_start IN (FROM months)
GROUP BY ALL
