SELECT c.creator_id, u.nickname,
       printf('%dh %dm', (sum(p.video.duration_s) // 3600)::BIGINT,
              (sum(p.video.duration_s) // 60 % 60)::BIGINT) AS total_time,
       round(sum(
           (p.video.duration_s::BIGINT * 1000000 // 60)::DECIMAL(20, 0) * 0.000001
           * CASE lower(rtrim(p.video.resolution, ' '))
                 WHEN '4k' THEN 0.5 WHEN '1080p' THEN 0.1 ELSE 0.05 END
       ), 2)::DECIMAL(20, 2) AS est_gb
FROM posts p
JOIN creators c USING (creator_id)
JOIN users u ON u.user_id = c.creator_id
JOIN lookups l ON l.lookup_id = c.category_id AND l.kind = 'category'
WHERE p.video.duration_s IS NOT NULL AND lower(rtrim(l.lookup_name, ' ')) = 'gaming'
GROUP BY c.creator_id, u.nickname
ORDER BY est_gb DESC, c.creator_id
