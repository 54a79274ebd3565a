SELECT 'fan' AS role, count(*) AS user_count FROM users ANTI JOIN creators ON creator_id = user_id
UNION ALL
SELECT 'creator', count(*) FROM creators
