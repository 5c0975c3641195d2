WITH docs AS MATERIALIZED {{document_words}},
items AS (
    SELECT CAST(item_id AS VARCHAR) AS item_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 13) AS width
    FROM benchmark WHERE len(words) > 0),
patterns AS (
    SELECT item_id, width, array_to_string(words[start : start + width - 1], ' ') AS phrase
    FROM items, unnest(range(1, len(words) - width + 2)) AS starts(start)),
phrases AS (
    SELECT document, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i : i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM items)),
hits AS (
    SELECT document, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT document, item_id, unnest(range(start, start + width)) AS word
          FROM phrases JOIN patterns USING (phrase))
    GROUP BY document)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (document)
