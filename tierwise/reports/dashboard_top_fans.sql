WITH fans AS (
    SELECT DISTINCT c.creator_id, u.user_id, u.nickname,
           (SELECT count(DISTINCT comment_id) FROM post_comments m WHERE m.user_id = u.user_id) AS comments,
           (SELECT count(DISTINCT post_id) FROM reactions r WHERE r.user_id = u.user_id) AS reactions
    FROM subscriptions s
    JOIN tiers t USING (tier_id)
    JOIN creators c ON c.creator_id = t.creator_id
    JOIN users u ON u.user_id = s.user_id
    WHERE lower(rtrim(s.status, ' ')) = 'activa'
)
SELECT creator_id, user_id,
       (row_number() OVER (PARTITION BY creator_id ORDER BY comments + reactions DESC, user_id))::INTEGER
           AS fan_rank,
       nickname, comments, reactions, comments + reactions AS interactions
FROM fans
QUALIFY fan_rank <= 5
