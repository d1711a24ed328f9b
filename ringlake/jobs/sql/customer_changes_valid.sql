SELECT * EXCLUDE (valid) FROM {{judged_customer_changes}} WHERE valid
