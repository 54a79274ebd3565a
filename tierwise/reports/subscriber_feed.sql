WITH follows AS (
    SELECT DISTINCT user_id, creator_id FROM subscriptions JOIN tiers USING (tier_id)
    WHERE lower(rtrim(status, ' ')) = 'activa'
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY published_at DESC, post_id)::INT AS feed_rank,
       post_id, creator_id, published_at, count(*) OVER (PARTITION BY user_id) AS backlog
FROM follows JOIN posts USING (creator_id)
ANTI JOIN reactions USING (user_id, post_id)
ANTI JOIN post_comments USING (user_id, post_id)
WHERE published_at <= TIMESTAMP '2026-03-31 12:00'
QUALIFY feed_rank <= 10
