SELECT r.request_id, CASE WHEN count(u.user_id) = 1 THEN min(u.user_id) END AS user_id,
       count(u.user_id) AS match_count,
       CASE count(u.user_id) WHEN 0 THEN 'missing' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS outcome
FROM (SELECT DISTINCT request_id, signup.email FROM requests WHERE kind = 'signup') r
LEFT JOIN users u ON lower(rtrim(u.email, ' ')) = lower(rtrim(r.email, ' '))
GROUP BY r.request_id
