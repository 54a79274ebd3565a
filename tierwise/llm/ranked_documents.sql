WITH uses AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), counts AS (
    SELECT id AS doc_id, term, count(*) AS repeats FROM uses WHERE NOT is_item GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(repeats) AS n_terms FROM counts
), impacts AS (
    SELECT doc_id, term,
           75 + 25 * sum(repeats) OVER (PARTITION BY doc_id) * n_documents // n_terms AS damping,
           1000000000 * repeats // (1000 * repeats + 12 * damping) AS impact,
           floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight
    FROM counts, corpus
), scores AS (
    SELECT id AS item_id, doc_id, sum(weight * impact)::BIGINT AS score
    FROM uses JOIN impacts USING (term) WHERE is_item GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
