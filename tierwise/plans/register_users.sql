WITH checked AS (
    SELECT DISTINCT request_id, signup.nickname, lower(rtrim(signup.nickname, ' ')) AS name,
           coalesce(signup.registered_at, requested_at) AS registered_at,
           CASE
               WHEN signup.birth_date > requested_at::DATE - INTERVAL 13 YEAR THEN 'under_age'
               WHEN signup.email IS NULL OR signup.password_hash IS NULL OR signup.nickname IS NULL
                 OR signup.birth_date IS NULL OR signup.country IS NULL OR signup.is_active IS NULL
                   THEN 'missing_value'
               WHEN length(signup.email) > 320 OR length(signup.password_hash) > 60
                 OR length(signup.nickname) > 50 OR length(signup.country) > 50 THEN 'too_long'
               WHEN NOT regexp_full_match(signup.email, '.+@.{2,}[.].{2,}', 's') THEN 'bad_email'
           END AS fault
    FROM requests WHERE kind = 'signup'
),
decided AS (
    SELECT *, coalesce(fault, CASE
        WHEN name IN (SELECT lower(rtrim(u.nickname, ' ')) FROM users u)
          OR EXISTS (FROM checked e WHERE e.name = c.name AND e.fault IS NULL AND e.request_id < c.request_id)
        THEN 'nickname_taken' END) AS reason
    FROM checked c
)
SELECT request_id, reason,
       (SELECT coalesce(max(user_id), 0) FROM users) + row_number() OVER (ORDER BY request_id) AS user_id,
       nickname, registered_at
FROM decided WHERE reason IS NULL
UNION ALL BY NAME
SELECT request_id, reason FROM decided WHERE reason IS NOT NULL
