SELECT DISTINCT request_id, signup.email, signup.password_hash, signup.nickname,
       coalesce(signup.registered_at, TIMESTAMP '2026-03-31 12:00:00') AS registered_at,
       signup.birth_date, signup.country, signup.is_active, signup.registered_at IS NULL AS defaulted
FROM requests
WHERE kind = 'signup'
