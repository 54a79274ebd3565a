WITH monthly AS (
    SELECT creator_id, date_trunc('month', issued_at)::DATE AS month,
           sum(total)::DECIMAL(20, 2) AS billed,
           CASE WHEN sum(total) > 1000 THEN 'Diamante' WHEN sum(total) >= 500 THEN 'Oro'
                ELSE 'Plata' END AS income_class
    FROM (SELECT DISTINCT * FROM invoices)
    JOIN subscriptions USING (subscription_id)
    JOIN tiers USING (tier_id)
    GROUP BY 1, 2
)
SELECT m.*, coalesce(earlier.income_class, 'Plata') AS previous_class
FROM monthly m
LEFT JOIN monthly earlier
    ON earlier.creator_id = m.creator_id AND earlier.month + INTERVAL 1 MONTH = m.month
