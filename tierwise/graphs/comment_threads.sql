WITH RECURSIVE
comments AS (SELECT DISTINCT comment_id, parent_comment_id FROM post_comments),
reached (comment_id, thread_state, path) AS (
    SELECT comment_id, if(parent_comment_id IS NULL, 'rooted', 'orphaned'), [comment_id]
    FROM comments
    WHERE parent_comment_id IS NULL OR parent_comment_id NOT IN (SELECT comment_id FROM comments)
    UNION ALL
    SELECT c.comment_id, r.thread_state, list_append(r.path, c.comment_id)
    FROM reached r JOIN comments c ON c.parent_comment_id = r.comment_id
),
rooted AS (
    SELECT comment_id, path[1] AS root_comment_id, (len(path) - 1)::INTEGER AS depth, descendants
    FROM reached
    JOIN (SELECT comment_id, count(*) - 1 AS descendants
          FROM (SELECT unnest(path) AS comment_id FROM reached) GROUP BY 1) USING (comment_id)
    WHERE thread_state = 'rooted'
)
SELECT comment_id, coalesce(thread_state, 'looped') AS thread_state, root_comment_id, depth, descendants
FROM comments LEFT JOIN reached USING (comment_id) LEFT JOIN rooted USING (comment_id)
