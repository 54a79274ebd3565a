SELECT user_id, email FROM users WHERE NOT regexp_full_match(email, '.+@.{2,}[.].{2,}', 's')
