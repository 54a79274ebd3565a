WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS uses
    FROM (SELECT DISTINCT post_id, lower(rtrim(lookup_name, ' ')) AS tag
          FROM post_tags JOIN posts USING (post_id) JOIN lookups ON lookup_id = tag_id AND kind = 'tag')
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS post_count,
       count(*) * (SELECT count(DISTINCT post_id) FROM named) / (a.uses * b.uses) AS lift
FROM named a JOIN named b ON a.post_id = b.post_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.uses, b.uses
HAVING count(*) >= 3
