SELECT subscription_id, user_id, renewal_date, agreed_price,
       (SELECT max(expires_on) FROM payment_methods m WHERE m.user_id = s.user_id) AS last_expiry
FROM subscriptions s
WHERE lower(rtrim(status, ' ')) = 'activa'
  AND renewal_date BETWEEN DATE '2026-03-31' AND DATE '2026-04-30'
  AND NOT EXISTS (
      FROM payment_methods m WHERE m.user_id = s.user_id AND m.expires_on >= s.renewal_date
  )
