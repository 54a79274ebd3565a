WITH facts AS (
    SELECT c.category_id, lower(rtrim(u.country, ' ')) AS country,
           date_trunc('month', i.issued_at)::DATE AS month, s.user_id, i.total, i.tax
    FROM (SELECT DISTINCT * FROM invoices) i
    JOIN subscriptions s USING (subscription_id)
    JOIN tiers t USING (tier_id)
    JOIN creators c ON c.creator_id = t.creator_id
    JOIN lookups l ON l.lookup_id = c.category_id AND l.kind = 'category'
    JOIN users u ON u.user_id = s.user_id
)
SELECT grouping(category_id, country, month)::INTEGER AS rolled_up, category_id, country, month,
       count(*) AS invoice_count, count(DISTINCT user_id) AS payers,
       sum(total)::DECIMAL(20, 2) AS billed, sum(tax)::DECIMAL(20, 2) AS tax
FROM facts
GROUP BY CUBE (category_id, country, month)
HAVING count(*) > 0
