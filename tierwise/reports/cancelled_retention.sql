SELECT c.creator_id, u.nickname, min(t.tier_name) AS tier_name, t.tier_position,
       (sum(s.end_date - s.start_date) // count(*))::BIGINT AS avg_days
FROM subscriptions s
JOIN tiers t USING (tier_id)
JOIN creators c ON c.creator_id = t.creator_id
JOIN users u ON u.user_id = c.creator_id
WHERE lower(rtrim(s.status, ' ')) = 'cancelada'
GROUP BY c.creator_id, u.nickname, lower(rtrim(t.tier_name, ' ')), t.tier_position
ORDER BY 4, 1, 3 NULLS FIRST
