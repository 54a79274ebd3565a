WITH RECURSIVE
holdings AS (
    SELECT user_id, [lower(rtrim(email, ' '))] AS held FROM users WHERE rtrim(email, ' ') <> ''
    UNION
    SELECT user_id, [lower(rtrim(brand, ' ')), lower(rtrim(last4, ' ')), lower(rtrim(holder, ' ')),
                     expires_on::VARCHAR]
    FROM payment_methods SEMI JOIN users USING (user_id)
    WHERE brand IS NOT NULL AND last4 IS NOT NULL AND holder IS NOT NULL
),
stars AS (SELECT user_id AS a, min(user_id) OVER (PARTITION BY held) AS b FROM holdings),
links AS (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
reached (origin, user_id) AS (
    SELECT user_id, user_id FROM users WHERE user_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT r.origin, l.b FROM reached r JOIN links l ON l.a = r.user_id
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY user_id
