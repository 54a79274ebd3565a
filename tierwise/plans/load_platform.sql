WITH RECURSIVE
valid_lookups AS (
    FROM lookups
    WHERE CASE kind
        WHEN 'category' THEN length(lookup_name) <= 50 AND length(lookup_detail) <= 320
        WHEN 'reaction_type' THEN length(lookup_name) <= 30 AND length(lookup_detail) <= 10
        WHEN 'tag' THEN length(lookup_name) <= 30 END
),
valid_users AS (
    FROM users
    QUALIFY user_id = min(user_id) OVER (PARTITION BY lower(rtrim(nickname, ' ')))
        AND length(email) <= 320 AND regexp_full_match(email, '.+@.{2,}[.].{2,}', 's')
        AND length(password_hash) <= 60 AND length(nickname) <= 50 AND length(country) <= 50
        AND birth_date IS NOT NULL
),
valid_creators AS (
    FROM creators WHERE length(bio) <= 320 AND length(bank_name) <= 50 AND length(bank_account) <= 50
),
valid_cards AS (
    FROM payment_methods WHERE length(last4) <= 4 AND length(brand) <= 30 AND length(holder) <= 30
),
valid_tiers AS (
    FROM tiers
    WHERE length(tier_name) <= 50 AND length(description) <= 320 AND price >= 0
      AND tier_position BETWEEN 0 AND 255
),
valid_subscriptions AS (
    FROM subscriptions
    WHERE lower(rtrim(status, ' ')) IN ('activa', 'cancelada', 'vencida') AND agreed_price >= 0
),
valid_invoices AS (
    SELECT DISTINCT * FROM invoices
    WHERE length(transaction_code) <= 32 AND least(subtotal, tax, total) >= 0
),
valid_posts AS (
    FROM posts
    WHERE length(title) <= 60
      AND lower(rtrim(content_type, ' ')) IN ('video', 'texto', 'imagen')
      AND (video IS NULL OR video.duration_s IS NOT NULL AND length(video.stream_url) <= 100
           AND lower(rtrim(video.resolution, ' ')) IN ('720p', '1080p', '4k'))
      AND (article IS NULL OR article.html IS NOT NULL AND length(article.free_summary) <= 500)
      AND (image IS NULL OR image.width IS NOT NULL AND image.height IS NOT NULL
           AND length(image.media_type) <= 30 AND length(coalesce(image.alt_text, '')) <= 255
           AND length(image.image_url) <= 100)
),
valid_links AS (SELECT DISTINCT * FROM post_tags),
valid_comments AS (SELECT DISTINCT * FROM post_comments WHERE length(body) <= 255),
valid_reactions AS (
    FROM reactions
    QUALIFY row_number() OVER (PARTITION BY user_id, post_id ORDER BY reacted_at, reaction_type_id) = 1
),
loaded_creators AS (
    FROM valid_creators SEMI JOIN valid_users ON user_id = creator_id
    SEMI JOIN valid_lookups ON lookup_id = category_id AND kind = 'category'
),
loaded_cards AS (FROM valid_cards SEMI JOIN valid_users USING (user_id)),
loaded_tiers AS (FROM valid_tiers SEMI JOIN loaded_creators USING (creator_id)),
loaded_subscriptions AS (
    FROM valid_subscriptions SEMI JOIN valid_users USING (user_id) SEMI JOIN loaded_tiers USING (tier_id)
),
loaded_invoices AS (FROM valid_invoices SEMI JOIN loaded_subscriptions USING (subscription_id)),
loaded_posts AS (FROM valid_posts SEMI JOIN loaded_creators USING (creator_id)),
loaded_links AS (
    FROM valid_links SEMI JOIN loaded_posts USING (post_id)
    SEMI JOIN valid_lookups ON lookup_id = tag_id AND kind = 'tag'
),
loaded_reactions AS (
    FROM valid_reactions SEMI JOIN valid_users USING (user_id) SEMI JOIN loaded_posts USING (post_id)
    SEMI JOIN valid_lookups ON lookup_id = reaction_type_id AND kind = 'reaction_type'
),
sound_comments AS (
    FROM valid_comments SEMI JOIN valid_users USING (user_id) SEMI JOIN loaded_posts USING (post_id)
),
cut_off (comment_id) AS (
    SELECT comment_id FROM sound_comments
    WHERE parent_comment_id NOT IN (SELECT comment_id FROM sound_comments)
    UNION
    SELECT c.comment_id FROM cut_off o JOIN sound_comments c ON c.parent_comment_id = o.comment_id
),
loaded_comments AS (FROM sound_comments ANTI JOIN cut_off USING (comment_id)),
counts (table_name, rows_read, different, valid, loaded) AS (
    SELECT 'lookups', count(*), count(DISTINCT t), (SELECT count(*) FROM valid_lookups),
           (SELECT count(*) FROM valid_lookups) FROM lookups t
    UNION ALL SELECT 'users', count(*), count(DISTINCT t), (SELECT count(*) FROM valid_users),
           (SELECT count(*) FROM valid_users) FROM users t
    UNION ALL SELECT 'creators', count(*), count(DISTINCT t), (SELECT count(*) FROM valid_creators),
           (SELECT count(*) FROM loaded_creators) FROM creators t
    UNION ALL SELECT 'payment_methods', count(*), count(DISTINCT t), (SELECT count(*) FROM valid_cards),
           (SELECT count(*) FROM loaded_cards) FROM payment_methods t
    UNION ALL SELECT 'tiers', count(*), count(DISTINCT t), (SELECT count(*) FROM valid_tiers),
           (SELECT count(*) FROM loaded_tiers) FROM tiers t
    UNION ALL SELECT 'subscriptions', count(*), count(DISTINCT t), (SELECT count(*) FROM valid_subscriptions),
           (SELECT count(*) FROM loaded_subscriptions) FROM subscriptions t
    UNION ALL SELECT 'invoices', count(*), count(DISTINCT t), (SELECT count(*) FROM valid_invoices),
           (SELECT count(*) FROM loaded_invoices) FROM invoices t
    UNION ALL SELECT 'posts', count(*), count(DISTINCT t), (SELECT count(*) FROM valid_posts),
           (SELECT count(*) FROM loaded_posts) FROM posts t
    UNION ALL SELECT 'post_tags', count(*), count(DISTINCT t), (SELECT count(*) FROM valid_links),
           (SELECT count(*) FROM loaded_links) FROM post_tags t
    UNION ALL SELECT 'post_comments', count(*), count(DISTINCT t), (SELECT count(*) FROM valid_comments),
           (SELECT count(*) FROM loaded_comments) FROM post_comments t
    UNION ALL SELECT 'reactions', count(*), count(DISTINCT t), (SELECT count(*) FROM valid_reactions),
           (SELECT count(*) FROM loaded_reactions) FROM reactions t
)
SELECT table_name, rows_read, rows_read - different AS rows_repeated, different - valid AS rows_invalid,
       valid - loaded AS rows_orphaned, loaded AS rows_loaded
FROM counts
