SELECT * EXCLUDE (valid) FROM {{judged_payments}} WHERE valid
