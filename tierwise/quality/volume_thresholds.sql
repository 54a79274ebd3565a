SELECT metric, actual, minimum::BIGINT AS minimum, actual >= minimum AS passed
FROM (
    SELECT 'users' AS metric, count(*) AS actual, 250 AS minimum FROM users
    UNION ALL SELECT 'creators', count(*), 20 FROM creators
    UNION ALL SELECT 'nsfw_creators', count(*) FILTER (is_nsfw), 5 FROM creators
    UNION ALL SELECT 'posts', count(*), 800 FROM posts
    UNION ALL SELECT 'subscriptions', count(*), 500 FROM subscriptions
    UNION ALL SELECT 'reactions', count(DISTINCT (user_id, post_id)), 1500 FROM reactions
    UNION ALL SELECT 'comments', count(DISTINCT comment_id), 1000 FROM post_comments
    UNION ALL SELECT 'tags', count(*) FILTER (kind = 'tag'), 50 FROM lookups
)
