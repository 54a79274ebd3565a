WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY creator_id) AS audience
    FROM (SELECT DISTINCT creator_id, user_id
          FROM subscriptions JOIN tiers USING (tier_id) JOIN creators USING (creator_id))
)
SELECT a.creator_id, b.creator_id AS other_creator_id,
       (row_number() OVER (PARTITION BY a.creator_id ORDER BY count(*) DESC, b.creator_id))::INTEGER
           AS overlap_rank,
       count(*) AS shared_users, count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.creator_id <> b.creator_id
GROUP BY a.creator_id, b.creator_id, a.audience, b.audience
QUALIFY overlap_rank <= 5
