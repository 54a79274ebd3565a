SELECT c.creator_id, u.nickname, count(*) AS post_count,
       round(avg(coalesce(m.n, 0) / r.n), 9) AS avg_ratio
FROM posts p
JOIN creators c USING (creator_id)
JOIN users u ON u.user_id = c.creator_id
LEFT JOIN (SELECT post_id, count(DISTINCT user_id) AS n FROM reactions GROUP BY 1) r
    ON r.post_id = p.post_id
LEFT JOIN (SELECT post_id, count(DISTINCT comment_id) AS n FROM post_comments GROUP BY 1) m
    ON m.post_id = p.post_id
GROUP BY c.creator_id, u.nickname
HAVING avg_ratio > 2
ORDER BY avg_ratio DESC, c.creator_id
