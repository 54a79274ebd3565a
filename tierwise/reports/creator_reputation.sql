WITH figures AS (
    SELECT c.creator_id,
           (SELECT count(DISTINCT user_id) FROM subscriptions JOIN tiers t USING (tier_id)
            WHERE t.creator_id = c.creator_id AND lower(rtrim(status, ' ')) = 'activa') AS subscribers,
           (SELECT count(*)
            FROM (SELECT post_id FROM reactions GROUP BY user_id, post_id
                  HAVING min(reacted_at) >= TIMESTAMP '2026-03-01 12:00:00')
            JOIN posts p USING (post_id)
            WHERE p.creator_id = c.creator_id) AS recent_reactions,
           (SELECT greatest(coalesce(date_diff('month', min(published_at)::DATE, DATE '2026-03-31'), 0), 0)
            FROM posts p WHERE p.creator_id = c.creator_id)::INTEGER AS months
    FROM creators c
)
SELECT *,
       least(0.5 * subscribers + 0.1 * recent_reactions + 2 * months, 100)::DECIMAL(5, 2) AS reputation
FROM figures
