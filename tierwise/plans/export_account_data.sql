WITH owned (user_id, table_name, happened_at) AS (
    SELECT user_id, 'users', registered_at FROM users
    UNION ALL SELECT creator_id, 'creators', NULL FROM creators
    UNION ALL SELECT creator_id, 'tiers', NULL FROM tiers
    UNION ALL SELECT creator_id, 'posts', published_at FROM posts
    UNION ALL SELECT user_id, 'payment_methods', NULL FROM payment_methods
    UNION ALL SELECT user_id, 'subscriptions', start_date FROM subscriptions
    UNION ALL SELECT user_id, 'post_comments', commented_at FROM (SELECT DISTINCT * FROM post_comments)
    UNION ALL SELECT user_id, 'reactions', reacted_at FROM (SELECT DISTINCT * FROM reactions)
    UNION ALL SELECT user_id, 'invoices', issued_at
              FROM (SELECT DISTINCT * FROM invoices) JOIN subscriptions USING (subscription_id)
    UNION ALL SELECT creator_id, 'post_tags', NULL
              FROM (SELECT DISTINCT * FROM post_tags) JOIN posts USING (post_id)
)
SELECT user_id, table_name, count(*) AS row_count, min(happened_at) AS first_at, max(happened_at) AS last_at
FROM owned SEMI JOIN users USING (user_id) GROUP BY ALL
