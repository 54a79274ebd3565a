SELECT upper(rtrim(content_type, ' ')) AS content_type, count(*) AS post_count FROM posts GROUP BY 1
