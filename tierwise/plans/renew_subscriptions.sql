WITH active AS (FROM subscriptions WHERE lower(rtrim(status, ' ')) = 'activa')
SELECT subscription_id, 'renewed' AS outcome, 'Activa' AS status,
       DATE '2026-04-30' AS renewal_date, DATE '2026-04-30' AS end_date,
       (SELECT coalesce(max(invoice_id), 0) FROM invoices) + row_number() OVER (ORDER BY subscription_id)
           AS invoice_id,
       round(agreed_price * 1.16, 2)::DECIMAL(11, 2) AS total
FROM active SEMI JOIN tiers USING (tier_id)
WHERE active.renewal_date <= DATE '2026-03-31' AND agreed_price >= 0
UNION ALL
SELECT subscription_id, 'expired', 'Vencida', renewal_date, end_date, NULL, NULL
FROM active WHERE renewal_date IS NULL AND end_date < DATE '2026-03-31'
