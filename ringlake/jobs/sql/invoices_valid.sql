SELECT * EXCLUDE (valid) FROM {{judged_invoices}} WHERE valid
