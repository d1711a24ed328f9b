SELECT * EXCLUDE (_rescued_data, _source_file, valid, place),
    count(*) FILTER (NOT valid) OVER twins AS invalid_rows
FROM {{judged_usage}}
WINDOW twins AS (PARTITION BY event_id)
QUALIFY place > 1 AND place = min(place) FILTER (valid) OVER twins
