WITH touches AS (
    SELECT user_id, post_id, commented_at::DATE AS day FROM (SELECT DISTINCT * FROM post_comments)
    UNION ALL
    SELECT user_id, post_id, min(reacted_at)::DATE FROM reactions GROUP BY 1, 2
),
settled AS (
    SELECT p.creator_id, x.user_id,
           EXISTS (
               FROM subscriptions s JOIN tiers t USING (tier_id)
               WHERE s.user_id = x.user_id AND t.creator_id = p.creator_id
                 AND x.day BETWEEN s.start_date AND s.end_date
           ) AS covered
    FROM touches x JOIN posts p USING (post_id)
    WHERE NOT p.is_public AND x.user_id <> p.creator_id
)
SELECT creator_id, count(*) AS interactions, count(*) FILTER (NOT covered) AS uncovered,
       count(DISTINCT user_id) FILTER (NOT covered) AS uncovered_users
FROM settled
GROUP BY creator_id
