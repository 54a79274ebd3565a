WITH earnings AS (
    SELECT c.creator_id, u.nickname, l.lookup_name AS category,
           (SELECT count(*)
            FROM subscriptions s JOIN tiers t USING (tier_id)
            WHERE t.creator_id = c.creator_id AND lower(rtrim(s.status, ' ')) = 'activa'
           ) AS active_subscriptions,
           coalesce(b.billed, 0)::DECIMAL(20, 2) AS billed
    FROM creators c
    JOIN users u ON u.user_id = c.creator_id
    JOIN lookups l ON l.lookup_id = c.category_id AND l.kind = 'category'
    LEFT JOIN (
        SELECT creator_id, sum(total) AS billed
        FROM (SELECT DISTINCT * FROM invoices)
        JOIN subscriptions USING (subscription_id)
        JOIN tiers USING (tier_id)
        WHERE issued_at >= TIMESTAMP '2026-02-28 12:00:00'
        GROUP BY creator_id
    ) b ON b.creator_id = c.creator_id
)
SELECT *,
       CASE WHEN billed > 1000 THEN 'Diamante' WHEN billed >= 500 THEN 'Oro' ELSE 'Plata' END
           AS income_class
FROM earnings
ORDER BY billed DESC, creator_id
