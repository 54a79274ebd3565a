SELECT CASE WHEN year(birth_date) >= 2001 THEN 'Gen Z'
            WHEN year(birth_date) >= 1981 THEN 'Millennials' ELSE 'Gen X' END AS generation,
       count(DISTINCT user_id) AS active_users,
       (((sum(agreed_price) * 1000000)::HUGEINT // count(*))::DECIMAL(24, 0) * 0.000001)
           ::DECIMAL(16, 6) AS avg_price
FROM subscriptions JOIN users USING (user_id)
WHERE lower(rtrim(status, ' ')) = 'activa'
GROUP BY 1
