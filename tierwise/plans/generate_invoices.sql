WITH decided AS (
    SELECT DISTINCT r.request_id, r.requested_at, s.subscription_id, s.user_id, s.tier_id,
           s.agreed_price, t.creator_id,
           CASE WHEN t.tier_id IS NULL THEN 'unknown_subscription'
                WHEN s.agreed_price < 0 THEN 'negative_price' END AS reason
    FROM requests r
    LEFT JOIN subscriptions s ON s.subscription_id = r.subscription_id
    LEFT JOIN tiers t ON t.tier_id = s.tier_id
    WHERE r.kind = 'invoice'
)
SELECT request_id, reason,
       (SELECT coalesce(max(invoice_id), 0) FROM invoices) + row_number() OVER (ORDER BY request_id)
           AS invoice_id,
       subscription_id,
       concat_ws('-', strftime(requested_at, '%Y%m%d'), user_id, subscription_id, tier_id, creator_id)[:32]
           AS transaction_code,
       requested_at AS issued_at, agreed_price AS subtotal,
       round(agreed_price * 0.16, 2)::DECIMAL(10, 2) AS tax,
       round(agreed_price * 1.16, 2)::DECIMAL(11, 2) AS total
FROM decided WHERE reason IS NULL
UNION ALL BY NAME
SELECT request_id, reason FROM decided WHERE reason IS NOT NULL
