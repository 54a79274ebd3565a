SELECT subscription_id, agreed_price AS amount,
       round(agreed_price * 0.16, 2)::DECIMAL(10, 2) AS tax,
       (agreed_price + round(agreed_price * 0.16, 2))::DECIMAL(11, 2) AS gross
FROM subscriptions
