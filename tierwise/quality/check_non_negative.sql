SELECT DISTINCT table_name, rule, id::VARCHAR AS row_key, amount
FROM (
    SELECT 'tiers' AS table_name, 'price' AS rule, tier_id AS id, price AS amount FROM tiers
    UNION ALL SELECT 'subscriptions', 'agreed_price', subscription_id, agreed_price FROM subscriptions
    UNION ALL SELECT 'invoices', 'subtotal', invoice_id, subtotal FROM invoices
    UNION ALL SELECT 'invoices', 'tax', invoice_id, tax FROM invoices
    UNION ALL SELECT 'invoices', 'total', invoice_id, total FROM invoices
)
WHERE amount < 0
