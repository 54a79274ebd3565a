SELECT p.post_id, l.lookup_name AS category, p.title, u.nickname AS creator,
       (1.5 * coalesce(r.n, 0) + 3 * coalesce(m.n, 0))::DECIMAL(20, 1) AS score
FROM posts p
JOIN creators c USING (creator_id)
JOIN users u ON u.user_id = c.creator_id
JOIN lookups l ON l.lookup_id = c.category_id AND l.kind = 'category'
LEFT JOIN (SELECT post_id, count(DISTINCT user_id) AS n FROM reactions GROUP BY 1) r
    ON r.post_id = p.post_id
LEFT JOIN (SELECT post_id, count(DISTINCT comment_id) AS n FROM post_comments GROUP BY 1) m
    ON m.post_id = p.post_id
QUALIFY rank() OVER (PARTITION BY c.category_id ORDER BY score DESC) = 1
ORDER BY category, p.post_id
