SELECT user_id, birth_date, coalesce(birth_date <= DATE '2013-03-31', true) AS accepted,
       CASE WHEN NOT accepted THEN 'under_age' END AS reason
FROM users
