WITH counted AS (
    SELECT * FROM reactions
    QUALIFY row_number() OVER (PARTITION BY user_id, post_id ORDER BY reacted_at, reaction_type_id) = 1
),
used AS (
    SELECT user_id, count(*) AS reaction_count, list(reaction_type_id) AS type_ids
    FROM counted GROUP BY 1
)
SELECT user_id, nickname, reaction_count
FROM used JOIN users USING (user_id)
WHERE list_has_all(
    type_ids, (SELECT coalesce(list(lookup_id), []) FROM lookups WHERE kind = 'reaction_type')
)
ORDER BY reaction_count DESC, user_id
