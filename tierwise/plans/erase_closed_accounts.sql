WITH RECURSIVE
closed AS (SELECT user_id FROM users WHERE NOT is_active),
reached (comment_id) AS (
    SELECT parent_comment_id FROM post_comments ANTI JOIN closed USING (user_id)
    UNION
    SELECT parent_comment_id FROM post_comments JOIN reached USING (comment_id)
),
blanked_comments AS (FROM post_comments SEMI JOIN closed USING (user_id) SEMI JOIN reached USING (comment_id)),
needed AS (
    SELECT user_id FROM blanked_comments UNION SELECT user_id FROM subscriptions
    UNION SELECT creator_id FROM creators UNION SELECT creator_id FROM tiers UNION SELECT creator_id FROM posts
)
SELECT 'users' AS table_name, user_id::VARCHAR AS row_key, user_id,
       if(user_id IN (FROM needed), 'blanked', 'deleted') AS action
FROM closed
UNION SELECT 'creators', creator_id::VARCHAR, user_id, 'blanked' FROM creators JOIN closed ON user_id = creator_id
UNION SELECT 'payment_methods', payment_method_id::VARCHAR, user_id, 'deleted' FROM payment_methods JOIN closed USING (user_id)
UNION SELECT 'reactions', user_id || ':' || post_id, user_id, 'deleted' FROM reactions JOIN closed USING (user_id)
UNION SELECT 'post_comments', comment_id::VARCHAR, user_id,
             if(comment_id IN (SELECT comment_id FROM blanked_comments), 'blanked', 'deleted')
      FROM post_comments JOIN closed USING (user_id)
