WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), item_windows AS (
    SELECT id AS item_id, words[place : place + 9] AS passage
    FROM split, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS places(place)
    WHERE is_item AND len(words) > 0
), words AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split WHERE NOT is_item
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM words
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM ahead, (SELECT DISTINCT len(passage) AS size FROM item_windows), item_windows
    WHERE words[1 : size] = passage AND len(passage) = size
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       found.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN found ON id = found.doc_id
WHERE NOT is_item
