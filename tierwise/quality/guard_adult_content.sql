SELECT s.subscription_id, s.user_id, s.tier_id,
       (c.is_nsfw AND u.birth_date + INTERVAL 18 YEAR > DATE '2026-03-31') IS NOT TRUE AS accepted,
       CASE WHEN NOT accepted THEN 'under_age' END AS reason
FROM subscriptions s
LEFT JOIN tiers t ON t.tier_id = s.tier_id
LEFT JOIN creators c ON c.creator_id = t.creator_id
LEFT JOIN users u ON u.user_id = s.user_id
