WITH issued AS (
    SELECT DISTINCT i.*, s.agreed_price FROM invoices i LEFT JOIN subscriptions s USING (subscription_id)
),
compared (invoice_id, problem, expected, actual) AS (
    SELECT invoice_id, 'wrong_subtotal', agreed_price, subtotal FROM issued
    UNION ALL SELECT invoice_id, 'wrong_tax', round(subtotal * 0.16, 2), tax FROM issued
    UNION ALL SELECT invoice_id, 'wrong_total', subtotal + tax, total FROM issued
)
SELECT invoice_id, problem, expected::DECIMAL(11, 2) AS expected, actual::DECIMAL(11, 2) AS actual
FROM compared WHERE expected <> actual
UNION ALL
SELECT invoice_id, 'unknown_subscription', NULL, NULL FROM issued WHERE agreed_price IS NULL
