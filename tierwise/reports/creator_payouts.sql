SELECT c.creator_id, c.bank_name, c.bank_account, u.nickname AS beneficiary,
       sum(i.total)::DECIMAL(20, 2) AS billed,
       (billed * 0.20)::DECIMAL(22, 4) AS commission,
       (billed * 0.80)::DECIMAL(22, 4) AS payout
FROM (SELECT DISTINCT * FROM invoices) i
JOIN subscriptions s USING (subscription_id)
JOIN tiers t USING (tier_id)
JOIN creators c ON c.creator_id = t.creator_id
JOIN users u ON u.user_id = c.creator_id
WHERE strftime(i.issued_at, '%Y-%m') = '2026-03' AND lower(rtrim(s.status, ' ')) = 'activa'
GROUP BY c.creator_id, c.bank_name, c.bank_account, u.nickname
ORDER BY payout DESC, c.creator_id
