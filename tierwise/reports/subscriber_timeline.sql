WITH days AS (
    SELECT creator_id, user_id,
           start_date + unnest(range(end_date - start_date + 1))::INTEGER AS day
    FROM subscriptions JOIN tiers USING (tier_id)
),
daily AS (SELECT creator_id, day, count(DISTINCT user_id) AS subscribers FROM days GROUP BY 1, 2),
runs AS (
    SELECT *,
           day - (row_number() OVER (PARTITION BY creator_id, subscribers ORDER BY day))::INTEGER AS run
    FROM daily
)
SELECT creator_id, min(day) AS from_date, max(day) AS to_date, subscribers
FROM runs
GROUP BY creator_id, subscribers, run
