-- Every order is applied to the documents, grouped by the letters of the filters that they fail.
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
verdicts AS (
    SELECT doc_id, part,
           concat(if(len(words) < 100, 'A', ''),
                  if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts),
marks AS (
    SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic
    FROM labels GROUP BY doc_id),
kinds AS (
    SELECT part, fails, good, toxic, count(*) AS n
    FROM verdicts LEFT JOIN marks USING (doc_id) GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
orders AS (
    SELECT concat(a.x, b.x, c.x, d.x, e.x) AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.x, b.x, c.x, d.x, e.x]) = 5),
applied AS (
    SELECT *, filter_order[step] AS letter, contains(fails, letter) AS fails_here,
           len(translate(fails, left(filter_order, step - 1), '')) < len(fails) AS gone
    FROM kinds, orders, range(1, 6) steps(step)),
counted AS (
    SELECT part, filter_order, step::INT AS step, letter,
           sum(if(NOT gone AND NOT fails_here, n, 0))::BIGINT AS kept,
           sum(if(NOT gone AND fails_here, n, 0))::BIGINT AS removed,
           sum(if(gone AND fails_here, n, 0))::BIGINT AS redundant,
           sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(NOT gone AND fails_here AND good, n, 0))::BIGINT AS good_lost,
           sum(if(NOT gone AND fails_here AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM applied GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
