SELECT user_id, nickname, count(*) OVER same AS user_count, min(user_id) OVER same AS first_user_id
FROM users
WHERE nickname IS NOT NULL
WINDOW same AS (PARTITION BY lower(rtrim(nickname, ' ')))
QUALIFY user_count > 1
