SELECT min(lookup_name) AS tag, count(*) AS post_count
FROM (SELECT DISTINCT * FROM post_tags)
JOIN posts USING (post_id)
JOIN lookups ON lookup_id = tag_id AND kind = 'tag'
WHERE published_at >= TIMESTAMP '2026-02-28 12:00:00'
GROUP BY lower(rtrim(lookup_name, ' '))
ORDER BY post_count DESC, tag
LIMIT 3
