SELECT 'lookups' AS table_name, count(*) AS row_count FROM lookups
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'creators', count(*) FROM creators
UNION ALL SELECT 'payment_methods', count(*) FROM payment_methods
UNION ALL SELECT 'tiers', count(*) FROM tiers
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
UNION ALL SELECT 'invoices', count(*) FROM invoices
UNION ALL SELECT 'posts', count(*) FROM posts
UNION ALL SELECT 'post_tags', count(*) FROM post_tags
UNION ALL SELECT 'post_comments', count(*) FROM post_comments
UNION ALL SELECT 'reactions', count(*) FROM reactions
UNION ALL SELECT 'requests', count(*) FROM requests
ORDER BY table_name
