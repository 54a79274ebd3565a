WITH RECURSIVE
edges AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS out_degree
    FROM (SELECT DISTINCT user_id, creator_id FROM subscriptions JOIN tiers USING (tier_id))
    WHERE user_id <> creator_id
      AND user_id IN (SELECT user_id FROM users) AND creator_id IN (SELECT user_id FROM users)
),
ranks (iteration, user_id, value) AS (
    SELECT 0, user_id, 1::DOUBLE FROM users
    UNION ALL
    SELECT r.iteration + 1, r.user_id,
           0.15 + 0.85 * (coalesce(received.amount, 0) + avg(if(o.user_id IS NULL, r.value, 0)) OVER ())
    FROM ranks r
    LEFT JOIN (SELECT DISTINCT user_id FROM edges) o ON o.user_id = r.user_id
    LEFT JOIN (SELECT creator_id, sum(value / out_degree) AS amount
               FROM ranks JOIN edges USING (user_id) GROUP BY 1) received
        ON received.creator_id = r.user_id
    WHERE r.iteration < 20
)
SELECT c.creator_id, (SELECT count(*) FROM edges e WHERE e.creator_id = c.creator_id) AS followers,
       r.value AS influence
FROM creators c JOIN ranks r ON r.user_id = c.creator_id AND r.iteration = 20
