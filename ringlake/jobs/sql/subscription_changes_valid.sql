SELECT * EXCLUDE (valid) FROM {{judged_subscription_changes}} WHERE valid
