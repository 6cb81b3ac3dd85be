WITH document_words AS (
    SELECT row_number() OVER () AS document, doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents ORDER BY ALL)
), item_words AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 13) AS size
    FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, size,
        unnest([array_to_string(words[place:place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)]) AS phrase
    FROM item_words
    WHERE size > 0
), phrases AS (
    SELECT document, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[place:place + size - 1], ' ') FOR place IN range(1, len(words) - size + 2)]) AS phrase
    FROM document_words, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT document, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT document, item_id, unnest(range(start, start + size)) AS word FROM phrases JOIN windows USING (size, phrase))
    GROUP BY document
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM document_words LEFT JOIN hits USING (document)
