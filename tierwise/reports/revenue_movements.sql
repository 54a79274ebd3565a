WITH paid AS (
    SELECT creator_id, user_id, date_trunc('month', issued_at)::DATE AS month, sum(total) AS amount
    FROM (SELECT DISTINCT * FROM invoices)
    JOIN subscriptions USING (subscription_id)
    JOIN tiers USING (tier_id)
    GROUP BY 1, 2, 3
),
compared AS (
    SELECT *, min(month) OVER (PARTITION BY creator_id, user_id) AS first_month
    FROM paid
    FULL JOIN (SELECT creator_id, user_id, (month + INTERVAL 1 MONTH)::DATE AS month, amount AS earlier
               FROM paid) USING (creator_id, user_id, month)
)
SELECT creator_id, month,
       coalesce(sum(earlier), 0)::DECIMAL(20, 2) AS opening,
       coalesce(sum(amount) FILTER (month = first_month), 0)::DECIMAL(20, 2) AS won,
       coalesce(sum(amount) FILTER (month > first_month AND earlier IS NULL), 0)::DECIMAL(20, 2) AS returned,
       coalesce(sum(amount - earlier) FILTER (amount > earlier), 0)::DECIMAL(20, 2) AS raised,
       coalesce(sum(amount - earlier) FILTER (amount < earlier), 0)::DECIMAL(20, 2) AS lowered,
       coalesce(sum(-earlier) FILTER (amount IS NULL), 0)::DECIMAL(20, 2) AS lost,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS closing
FROM compared
WHERE month <= DATE '2026-03-01'
GROUP BY creator_id, month
