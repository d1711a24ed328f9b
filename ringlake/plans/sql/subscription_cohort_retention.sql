WITH periods AS {{subscription_periods}}, cohorts AS (
    SELECT subscription_id, date_trunc('month', min(valid_from))::DATE AS cohort_month
    FROM periods WHERE status = 'ACTIVE' GROUP BY ALL
), ages AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month,
        (SELECT max(greatest(valid_from, valid_to))::DATE FROM periods))))::INT AS months_since
    FROM cohorts
), checked AS (
    SELECT *, cohort_month + to_months(months_since + 1) AS moment FROM ages
)
SELECT cohort_month, months_since, count(*) AS cohort_size, count(p.status) AS retained,
    retained / cohort_size AS retention
FROM checked c LEFT JOIN periods p
    ON p.subscription_id = c.subscription_id AND p.status = 'ACTIVE'
    AND valid_from <= moment AND (valid_to > moment) IS NOT FALSE
GROUP BY cohort_month, months_since
