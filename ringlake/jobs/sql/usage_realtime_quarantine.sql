SELECT * EXCLUDE (valid), 'Invalid realtime telecom usage event' AS reject_reason
FROM {{judged_messages}}
WHERE NOT valid
