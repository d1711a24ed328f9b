SELECT * EXCLUDE (valid), 'Invalid customer CDC envelope or payload' AS reject_reason
FROM {{judged_customer_changes}}
WHERE NOT valid
