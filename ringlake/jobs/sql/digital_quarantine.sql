SELECT * EXCLUDE (valid, payload, raw_line), 'Invalid digital event' AS reject_reason
FROM {{judged_digital_lines}}
WHERE NOT valid
