WITH targets (parent, id) AS (
    SELECT 'lookup ' || kind, lookup_id FROM lookups
    UNION ALL SELECT 'user', user_id FROM users
    UNION ALL SELECT 'creator', creator_id FROM creators
    UNION ALL SELECT 'tier', tier_id FROM tiers
    UNION ALL SELECT 'subscription', subscription_id FROM subscriptions
    UNION ALL SELECT 'post', post_id FROM posts
    UNION ALL SELECT 'comment', comment_id FROM post_comments
),
pointers (table_name, row_key, rule, parent, id) AS (
    SELECT 'creators', creator_id::VARCHAR, unnest(['creator_id', 'category_id']),
           unnest(['user', 'lookup category']), unnest([creator_id, category_id])
    FROM creators
    UNION ALL
    SELECT 'payment_methods', payment_method_id::VARCHAR, 'user_id', 'user', user_id FROM payment_methods
    UNION ALL
    SELECT 'tiers', tier_id::VARCHAR, 'creator_id', 'creator', creator_id FROM tiers
    UNION ALL
    SELECT 'subscriptions', subscription_id::VARCHAR, unnest(['user_id', 'tier_id']),
           unnest(['user', 'tier']), unnest([user_id, tier_id])
    FROM subscriptions
    UNION ALL
    SELECT 'invoices', invoice_id::VARCHAR, 'subscription_id', 'subscription', subscription_id FROM invoices
    UNION ALL
    SELECT 'posts', post_id::VARCHAR, 'creator_id', 'creator', creator_id FROM posts
    UNION ALL
    SELECT 'post_tags', concat(post_id, ':', tag_id), unnest(['post_id', 'tag_id']),
           unnest(['post', 'lookup tag']), unnest([post_id, tag_id])
    FROM post_tags
    UNION ALL
    SELECT 'post_comments', comment_id::VARCHAR, unnest(['user_id', 'post_id', 'parent_comment_id']),
           unnest(['user', 'post', 'comment']), unnest([user_id, post_id, parent_comment_id])
    FROM post_comments
    UNION ALL
    SELECT 'reactions', concat(user_id, ':', post_id), unnest(['user_id', 'post_id', 'reaction_type_id']),
           unnest(['user', 'post', 'lookup reaction_type']), unnest([user_id, post_id, reaction_type_id])
    FROM reactions
)
SELECT DISTINCT table_name, rule, row_key, id AS missing_id
FROM pointers ANTI JOIN targets USING (parent, id)
WHERE id IS NOT NULL
