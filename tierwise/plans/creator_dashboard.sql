WITH sold AS (SELECT * FROM subscriptions JOIN tiers USING (tier_id)),
touches AS (
    SELECT user_id, post_id FROM (SELECT DISTINCT * FROM post_comments)
    UNION ALL
    SELECT DISTINCT user_id, post_id FROM reactions
),
fans AS (
    SELECT creator_id, user_id, count(post_id) AS n
    FROM (SELECT DISTINCT creator_id, user_id FROM sold WHERE lower(rtrim(status, ' ')) = 'activa')
    JOIN users USING (user_id) LEFT JOIN touches USING (user_id)
    GROUP BY 1, 2
),
published AS (
    SELECT creator_id, post_id, count(user_id) AS n
    FROM posts LEFT JOIN touches USING (post_id)
    WHERE published_at BETWEEN TIMESTAMP '2026-01-01' AND TIMESTAMP '2026-03-15'
    GROUP BY 1, 2
)
SELECT creator_id,
       (SELECT coalesce(sum(total), 0)::DECIMAL(20, 2)
        FROM (SELECT DISTINCT * FROM invoices) JOIN sold s USING (subscription_id)
        WHERE s.creator_id = c.creator_id
          AND issued_at BETWEEN TIMESTAMP '2026-01-01' AND TIMESTAMP '2026-03-15') AS earned,
       (SELECT count(DISTINCT user_id) FROM sold s
        WHERE s.creator_id = c.creator_id
          AND start_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-15') AS new_subscribers,
       (SELECT coalesce(list(user_id ORDER BY n DESC, user_id)[:5], []) FROM fans f
        WHERE f.creator_id = c.creator_id) AS top_fan_ids,
       (SELECT first(post_id ORDER BY n DESC, post_id) FROM published p
        WHERE p.creator_id = c.creator_id) AS best_post_id
FROM creators c
