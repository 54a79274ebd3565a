SELECT 'subscriptions' AS table_name, 'status' AS rule, subscription_id::VARCHAR AS row_key,
       status AS bad_value
FROM subscriptions WHERE lower(rtrim(status, ' ')) NOT IN ('activa', 'cancelada', 'vencida')
UNION ALL
SELECT 'posts', 'content_type', post_id::VARCHAR, content_type
FROM posts WHERE lower(rtrim(content_type, ' ')) NOT IN ('video', 'texto', 'imagen')
UNION ALL
SELECT 'posts', 'video.resolution', post_id::VARCHAR, video.resolution
FROM posts WHERE lower(rtrim(video.resolution, ' ')) NOT IN ('720p', '1080p', '4k')
