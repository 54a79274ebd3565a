SELECT user_id, nickname, coalesce(max(renewal_date), max(start_date)) AS last_date,
       coalesce(sum(total), 0)::DECIMAL(20, 2) AS spent
FROM (SELECT user_id FROM users EXCEPT SELECT user_id FROM post_comments
      EXCEPT SELECT user_id FROM reactions)
JOIN users USING (user_id)
JOIN subscriptions USING (user_id)
LEFT JOIN (SELECT DISTINCT * FROM invoices) USING (subscription_id)
WHERE lower(rtrim(status, ' ')) = 'activa'
GROUP BY user_id, nickname
ORDER BY spent DESC, user_id
