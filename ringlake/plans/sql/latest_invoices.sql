SELECT DISTINCT ON (invoice_id) invoice_id, customer_id, invoice_date, amount
FROM {{invoices_valid}}
ORDER BY invoice_id, _ingested_at DESC, amount DESC, invoice_date DESC, customer_id DESC
