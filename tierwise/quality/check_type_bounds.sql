SELECT DISTINCT table_name, rule, id::VARCHAR AS row_key, actual::BIGINT AS actual
FROM (
    SELECT 'users' AS table_name, 'email' AS rule, user_id AS id, length(email) AS actual, 320 AS most
    FROM users
    UNION ALL SELECT 'users', 'password_hash', user_id, length(password_hash), 60 FROM users
    UNION ALL SELECT 'users', 'nickname', user_id, length(nickname), 50 FROM users
    UNION ALL SELECT 'users', 'country', user_id, length(country), 50 FROM users
    UNION ALL SELECT 'creators', 'bio', creator_id, length(bio), 320 FROM creators
    UNION ALL SELECT 'creators', 'bank_name', creator_id, length(bank_name), 50 FROM creators
    UNION ALL SELECT 'creators', 'bank_account', creator_id, length(bank_account), 50 FROM creators
    UNION ALL SELECT 'payment_methods', 'last4', payment_method_id, length(last4), 4 FROM payment_methods
    UNION ALL SELECT 'payment_methods', 'brand', payment_method_id, length(brand), 30 FROM payment_methods
    UNION ALL SELECT 'payment_methods', 'holder', payment_method_id, length(holder), 30 FROM payment_methods
    UNION ALL SELECT 'tiers', 'tier_name', tier_id, length(tier_name), 50 FROM tiers
    UNION ALL SELECT 'tiers', 'description', tier_id, length(description), 320 FROM tiers
    UNION ALL SELECT 'tiers', 'tier_position', tier_id, tier_position, 255 FROM tiers
    UNION ALL SELECT 'invoices', 'transaction_code', invoice_id, length(transaction_code), 32 FROM invoices
    UNION ALL SELECT 'post_comments', 'body', comment_id, length(body), 255 FROM post_comments
    UNION ALL SELECT 'posts', 'title', post_id, length(title), 60 FROM posts
    UNION ALL SELECT 'posts', 'video.stream_url', post_id, length(video.stream_url), 100 FROM posts
    UNION ALL SELECT 'posts', 'article.free_summary', post_id, length(article.free_summary), 500 FROM posts
    UNION ALL SELECT 'posts', 'image.media_type', post_id, length(image.media_type), 30 FROM posts
    UNION ALL SELECT 'posts', 'image.alt_text', post_id, length(image.alt_text), 255 FROM posts
    UNION ALL SELECT 'posts', 'image.image_url', post_id, length(image.image_url), 100 FROM posts
    UNION ALL SELECT 'lookups', 'lookup_name', lookup_id, length(lookup_name), if(kind = 'category', 50, 30)
              FROM lookups
    UNION ALL SELECT 'lookups', 'lookup_detail', lookup_id, length(lookup_detail),
                     CASE kind WHEN 'category' THEN 320 WHEN 'reaction_type' THEN 10 END
              FROM lookups
)
WHERE actual < 0 OR actual > most
