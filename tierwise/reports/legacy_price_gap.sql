SELECT tier_id, creator_id, price, count(*) AS active_subscriptions,
       count(*) FILTER (agreed_price < price) AS below_price,
       sum(greatest(price - agreed_price, 0))::DECIMAL(20, 2) AS monthly_gap
FROM subscriptions JOIN tiers USING (tier_id)
WHERE lower(rtrim(status, ' ')) = 'activa'
GROUP BY tier_id, creator_id, price
HAVING below_price > 0
ORDER BY monthly_gap DESC, tier_id
