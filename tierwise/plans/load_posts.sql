SELECT post_id, creator_id, title, published_at, upper(rtrim(content_type, ' ')) AS content_type,
       video.duration_s, replace(lower(rtrim(video.resolution, ' ')), 'k', 'K') AS resolution,
       length(article.html)::INTEGER AS html_chars, image.width, image.height
FROM posts SEMI JOIN creators USING (creator_id)
WHERE length(title) <= 60
  AND lower(rtrim(posts.content_type, ' ')) IN ('video', 'texto', 'imagen')
  AND (video IS NULL OR video.duration_s IS NOT NULL AND length(video.stream_url) <= 100
       AND lower(rtrim(video.resolution, ' ')) IN ('720p', '1080p', '4k'))
  AND (article IS NULL OR article.html IS NOT NULL AND length(article.free_summary) <= 500)
  AND (image IS NULL OR image.width IS NOT NULL AND image.height IS NOT NULL
       AND length(image.media_type) <= 30 AND length(coalesce(image.alt_text, '')) <= 255
       AND length(image.image_url) <= 100)
