WITH figures AS (
    SELECT c.creator_id, u.nickname,
           (SELECT count(DISTINCT s.user_id) FROM subscriptions s JOIN tiers t USING (tier_id)
            WHERE t.creator_id = c.creator_id AND lower(rtrim(status, ' ')) = 'activa') AS subscribers,
           (SELECT count(*)
            FROM (SELECT r.post_id FROM reactions r GROUP BY r.user_id, r.post_id
                  HAVING min(reacted_at) >= TIMESTAMP '2026-03-01 12:00:00')
            JOIN posts p USING (post_id)
            WHERE p.creator_id = c.creator_id) AS recent_reactions,
           (SELECT greatest(date_diff('month', min(published_at)::DATE, DATE '2026-03-31'), 0)
            FROM posts p WHERE p.creator_id = c.creator_id) AS months
    FROM creators c JOIN users u ON u.user_id = c.creator_id
    WHERE NOT c.is_nsfw AND c.creator_id IN (
        SELECT creator_id FROM posts WHERE lower(rtrim(content_type, ' ')) IN ('video', 'imagen')
    )
)
SELECT creator_id, nickname, subscribers,
       least(0.5 * subscribers + 0.1 * recent_reactions + 2 * months, 100)::DECIMAL(5, 2) AS reputation
FROM figures
ORDER BY reputation DESC, creator_id
