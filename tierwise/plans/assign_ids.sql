SELECT invoice_id, subscription_id,
       row_number() OVER (ORDER BY issued_at, invoice_id) AS new_invoice_id, new_subscription_id
FROM (SELECT DISTINCT * FROM invoices)
LEFT JOIN (
    SELECT subscription_id, row_number() OVER (ORDER BY start_date, subscription_id) AS new_subscription_id
    FROM subscriptions
) USING (subscription_id)
