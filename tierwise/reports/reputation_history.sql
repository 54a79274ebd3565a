WITH grid AS (
    SELECT creator_id, last_day(DATE '2025-04-01' + to_months(unnest(range(12))::INTEGER)) AS month_end
    FROM creators
),
reacted AS (
    SELECT creator_id, min(reacted_at)::DATE AS day
    FROM reactions JOIN posts USING (post_id)
    GROUP BY creator_id, user_id, post_id
),
figures AS (
    SELECT g.*,
           (SELECT count(DISTINCT user_id) FROM subscriptions JOIN tiers t USING (tier_id)
            WHERE t.creator_id = g.creator_id AND g.month_end BETWEEN start_date AND end_date
           ) AS subscribers,
           (SELECT count(*) FROM reacted r
            WHERE r.creator_id = g.creator_id AND r.day BETWEEN g.month_end - 29 AND g.month_end
           ) AS recent_reactions,
           greatest(coalesce(date_diff('month', d.debut, g.month_end), 0), 0)::INTEGER AS months
    FROM grid g
    LEFT JOIN (SELECT creator_id, min(published_at)::DATE AS debut FROM posts GROUP BY 1) d
        ON d.creator_id = g.creator_id
)
SELECT *,
       least(0.5 * subscribers + 0.1 * recent_reactions + 2 * months, 100)::DECIMAL(5, 2) AS reputation
FROM figures
