WITH mentions AS (
    SELECT request_id, place, rtrim(left(trim(part, ' '), 30), ' ') AS spelling, lower(spelling) AS name
    FROM (SELECT request_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
          FROM (SELECT request_id, string_split(tag_list, ',') AS parts FROM requests WHERE kind = 'publish'))
    WHERE spelling <> ''
),
known AS (
    SELECT lower(rtrim(lookup_name, ' ')) AS name, min(lookup_id) AS tag_id,
           arg_min(lookup_name, lookup_id) AS tag_name, false AS is_new
    FROM lookups WHERE kind = 'tag' GROUP BY 1
),
created AS (
    SELECT name,
           (SELECT coalesce(max(lookup_id), 0) FROM lookups) + row_number() OVER (ORDER BY request_id, place),
           spelling, true
    FROM (FROM mentions ANTI JOIN known USING (name)
          QUALIFY row_number() OVER (PARTITION BY name ORDER BY request_id, place) = 1)
)
SELECT DISTINCT request_id, tag_id, tag_name, is_new
FROM mentions JOIN (FROM known UNION ALL FROM created) USING (name)
