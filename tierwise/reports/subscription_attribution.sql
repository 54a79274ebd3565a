WITH touches AS (
    SELECT user_id, creator_id, post_id, interacted_at
    FROM (
        SELECT user_id, post_id, commented_at AS interacted_at FROM post_comments
        UNION ALL
        SELECT user_id, post_id, min(reacted_at) FROM reactions GROUP BY 1, 2
    ) JOIN posts USING (post_id)
),
billing AS (
    SELECT subscription_id, sum(total) AS billed FROM (SELECT DISTINCT * FROM invoices) GROUP BY 1
)
SELECT s.subscription_id, t.creator_id, x.post_id, x.interacted_at,
       coalesce(b.billed, 0)::DECIMAL(20, 2) AS billed
FROM subscriptions s
JOIN tiers t USING (tier_id)
LEFT JOIN billing b ON b.subscription_id = s.subscription_id
LEFT JOIN touches x ON x.user_id = s.user_id AND x.creator_id = t.creator_id
    AND x.interacted_at >= s.start_date - INTERVAL 30 DAY AND x.interacted_at < s.start_date
QUALIFY row_number() OVER (
    PARTITION BY s.subscription_id ORDER BY x.interacted_at DESC, x.post_id
) = 1
