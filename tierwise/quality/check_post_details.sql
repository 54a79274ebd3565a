SELECT post_id, detail, content_type, if(present, 'unexpected', 'missing') AS problem
FROM (
    SELECT post_id, content_type,
           unnest(['video', 'article', 'image']) AS detail,
           unnest(['video', 'texto', 'imagen']) AS owner,
           unnest([video IS NOT NULL, article IS NOT NULL, image IS NOT NULL]) AS present
    FROM posts
)
WHERE present <> (lower(rtrim(content_type, ' ')) = owner)
