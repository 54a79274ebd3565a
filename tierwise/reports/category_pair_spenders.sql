WITH spend AS (
    SELECT s.user_id, c.category_id, sum(i.total) AS spent
    FROM (SELECT DISTINCT * FROM invoices) i
    JOIN subscriptions s USING (subscription_id)
    JOIN tiers t USING (tier_id)
    JOIN creators c ON c.creator_id = t.creator_id
    JOIN lookups l ON l.lookup_id = c.category_id AND l.kind = 'category'
    JOIN users u ON u.user_id = s.user_id
    GROUP BY 1, 2
)
SELECT a.category_id AS category_a, b.category_id AS category_b, count(*) AS shared_users,
       sum(a.spent + b.spent)::DECIMAL(20, 2) AS spent,
       count(*) FILTER (a.spent + b.spent > 140) AS big_spenders
FROM spend a JOIN spend b ON a.user_id = b.user_id AND a.category_id < b.category_id
GROUP BY 1, 2
