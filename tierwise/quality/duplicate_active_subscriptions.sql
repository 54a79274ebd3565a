SELECT user_id, creator_id, list(subscription_id ORDER BY subscription_id) AS subscription_ids,
       list_sum(list(agreed_price ORDER BY subscription_id)[2:])::DECIMAL(20, 2) AS excess_price
FROM subscriptions JOIN tiers USING (tier_id)
WHERE lower(rtrim(status, ' ')) = 'activa'
GROUP BY user_id, creator_id
HAVING count(*) > 1
