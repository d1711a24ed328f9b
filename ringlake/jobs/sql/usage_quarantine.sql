SELECT * EXCLUDE (valid, place), 'Invalid telecom usage event' AS reject_reason
FROM {{judged_usage}}
WHERE NOT valid
