WITH decided AS (
    SELECT DISTINCT request_id, post.title, upper(rtrim(post.content_type, ' ')) AS spelled, tag_list,
           CASE
               WHEN creator_id IS NULL OR post.title IS NULL OR post.published_at IS NULL
                 OR post.is_public IS NULL OR post.content_type IS NULL THEN 'missing_value'
               WHEN spelled NOT IN ('VIDEO', 'TEXTO', 'IMAGEN') THEN 'bad_type'
               WHEN creator_id NOT IN (SELECT creator_id FROM creators) THEN 'unknown_creator'
               WHEN CASE spelled
                   WHEN 'VIDEO' THEN post.video.duration_s IS NOT NULL AND post.video.stream_url IS NOT NULL
                       AND lower(rtrim(post.video.resolution, ' ')) IN ('720p', '1080p', '4k')
                   WHEN 'TEXTO' THEN post.article.html IS NOT NULL AND post.article.free_summary IS NOT NULL
                   ELSE post.image.width IS NOT NULL AND post.image.height IS NOT NULL
                       AND post.image.media_type IS NOT NULL AND post.image.image_url IS NOT NULL
               END IS NOT TRUE THEN 'bad_detail'
           END AS reason
    FROM requests WHERE kind = 'publish'
)
SELECT request_id, reason,
       (SELECT coalesce(max(post_id), 0) FROM posts) + row_number() OVER (ORDER BY request_id) AS post_id,
       left(title, 60) AS title, spelled AS content_type,
       list_unique([
           nullif(lower(rtrim(left(trim(part, ' '), 30), ' ')), '')
           FOR part IN string_split(coalesce(tag_list, ''), ',')
       ])::BIGINT AS tag_count
FROM decided WHERE reason IS NULL
UNION ALL BY NAME
SELECT request_id, reason FROM decided WHERE reason IS NOT NULL
