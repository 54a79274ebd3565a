SELECT min(spelling) AS domain, count(*) AS user_count
FROM (SELECT regexp_replace(email, '^[^@]*@', '') AS spelling FROM users WHERE email IS NOT NULL)
GROUP BY lower(rtrim(spelling, ' '))
HAVING count(*) > 10
ORDER BY user_count DESC, domain
