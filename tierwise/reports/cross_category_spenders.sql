SELECT u.user_id, u.nickname, sum(i.total)::DECIMAL(20, 2) AS spent
FROM (SELECT DISTINCT * FROM invoices) i
JOIN subscriptions s USING (subscription_id)
JOIN tiers t USING (tier_id)
JOIN creators c ON c.creator_id = t.creator_id
JOIN (SELECT lookup_id, lower(rtrim(lookup_name, ' ')) AS name FROM lookups WHERE kind = 'category') l
    ON l.lookup_id = c.category_id AND l.name IN ('tecnología', 'fitness')
JOIN users u ON u.user_id = s.user_id
GROUP BY u.user_id, u.nickname
HAVING count(DISTINCT l.name) = 2 AND spent > 140
ORDER BY spent DESC, u.user_id
