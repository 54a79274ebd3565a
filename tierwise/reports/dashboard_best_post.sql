WITH published AS (
    SELECT creator_id, post_id, title, published_at, content_type,
           (SELECT count(DISTINCT comment_id) FROM post_comments m WHERE m.post_id = p.post_id) AS comments,
           (SELECT count(DISTINCT user_id) FROM reactions r WHERE r.post_id = p.post_id) AS reactions
    FROM posts p JOIN creators USING (creator_id)
    WHERE published_at BETWEEN TIMESTAMP '2026-01-01' AND TIMESTAMP '2026-03-15'
)
SELECT *, comments + reactions AS interactions
FROM published
QUALIFY row_number() OVER (PARTITION BY creator_id ORDER BY interactions DESC, post_id) = 1
