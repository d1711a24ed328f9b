SELECT * EXCLUDE (valid), 'Invalid subscription CDC envelope or payload' AS reject_reason
FROM {{judged_subscription_changes}}
WHERE NOT valid
