WITH towers AS (
    SELECT DISTINCT ON (tower_id) * FROM ref_cell_towers
    ORDER BY tower_id, technology DESC, region_id DESC, city DESC
), regions AS (
    SELECT region_id, max(region_name) AS region_name FROM ref_regions GROUP BY ALL
)
SELECT usage_date, region_id, region_name, city, technology, count(*) AS event_count,
    count(DISTINCT customer_id) AS customer_count, sum(bytes)::BIGINT AS total_bytes,
    count(*) FILTER (region <> region_id) AS visitor_events
FROM {{usage_facts}}
LEFT JOIN towers USING (tower_id)
LEFT JOIN regions USING (region_id)
LEFT JOIN {{customer_current}} USING (customer_id)
GROUP BY ALL
