WITH sold AS (SELECT * FROM subscriptions JOIN tiers USING (tier_id))
SELECT c.creator_id,
       coalesce(sum(i.total) FILTER (
           i.issued_at BETWEEN TIMESTAMP '2026-01-01' AND TIMESTAMP '2026-03-15'
       ), 0)::DECIMAL(20, 2) AS earned,
       count(DISTINCT s.user_id) FILTER (
           s.start_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-15'
       ) AS new_subscribers
FROM creators c
LEFT JOIN sold s ON s.creator_id = c.creator_id
LEFT JOIN (SELECT DISTINCT * FROM invoices) i ON i.subscription_id = s.subscription_id
GROUP BY c.creator_id
