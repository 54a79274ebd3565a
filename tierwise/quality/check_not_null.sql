WITH flags AS (
    SELECT 'lookups' AS table_name, lookup_id::VARCHAR AS row_key,
           lookup_name IS NULL AS lookup_name, lookup_detail IS NULL AND kind <> 'tag' AS lookup_detail
    FROM lookups
    UNION ALL BY NAME
    SELECT 'users' AS table_name, user_id::VARCHAR AS row_key, COLUMNS(*) IS NULL FROM users
    UNION ALL BY NAME
    SELECT 'creators' AS table_name, creator_id::VARCHAR AS row_key, COLUMNS(*) IS NULL FROM creators
    UNION ALL BY NAME
    SELECT 'payment_methods' AS table_name, payment_method_id::VARCHAR AS row_key, COLUMNS(*) IS NULL
    FROM payment_methods
    UNION ALL BY NAME
    SELECT 'tiers' AS table_name, tier_id::VARCHAR AS row_key, COLUMNS(*) IS NULL FROM tiers
    UNION ALL BY NAME
    SELECT 'subscriptions' AS table_name, subscription_id::VARCHAR AS row_key,
           COLUMNS(* EXCLUDE renewal_date) IS NULL
    FROM subscriptions
    UNION ALL BY NAME
    SELECT 'invoices' AS table_name, invoice_id::VARCHAR AS row_key, COLUMNS(*) IS NULL FROM invoices
    UNION ALL BY NAME
    SELECT 'posts' AS table_name, post_id::VARCHAR AS row_key,
           COLUMNS(* EXCLUDE (video, article, image)) IS NULL
    FROM posts
    UNION ALL BY NAME
    SELECT 'posts' AS table_name, post_id::VARCHAR AS row_key,
           video.duration_s IS NULL AS "video.duration_s",
           video.resolution IS NULL AS "video.resolution",
           video.stream_url IS NULL AS "video.stream_url"
    FROM posts WHERE video IS NOT NULL
    UNION ALL BY NAME
    SELECT 'posts' AS table_name, post_id::VARCHAR AS row_key,
           article.html IS NULL AS "article.html",
           article.free_summary IS NULL AS "article.free_summary"
    FROM posts WHERE article IS NOT NULL
    UNION ALL BY NAME
    SELECT 'posts' AS table_name, post_id::VARCHAR AS row_key,
           image.width IS NULL AS "image.width", image.height IS NULL AS "image.height",
           image.media_type IS NULL AS "image.media_type",
           image.image_url IS NULL AS "image.image_url"
    FROM posts WHERE image IS NOT NULL
    UNION ALL BY NAME
    SELECT 'post_tags' AS table_name, concat_ws(':', post_id, tag_id) AS row_key, COLUMNS(*) IS NULL
    FROM post_tags
    UNION ALL BY NAME
    SELECT 'post_comments' AS table_name, comment_id::VARCHAR AS row_key,
           COLUMNS(* EXCLUDE parent_comment_id) IS NULL
    FROM post_comments
    UNION ALL BY NAME
    SELECT 'reactions' AS table_name, concat_ws(':', user_id, post_id) AS row_key, COLUMNS(*) IS NULL
    FROM reactions
)
SELECT DISTINCT table_name, rule, row_key
FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (table_name, row_key)) INTO NAME rule VALUE missing)
WHERE missing
