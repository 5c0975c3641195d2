-- Each payload with its verdict and, if that is ok, its list of records.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM feed_payloads
),
listed AS (
    SELECT *,
           CASE WHEN feed <> 'catalog' THEN document
                WHEN json_type(document) <> 'OBJECT' THEN NULL
                WHEN coalesce(json_type(document, '$.cards'), 'NULL') = 'NULL' THEN '[]'
                ELSE document -> '$.cards' END AS listing,
           listing -> '$[*]' AS items
    FROM parsed
)
SELECT payload_id, tenant, load_date, feed, landed_at,
       CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\n\r]*(null)?[ \t\n\r]*') THEN 'empty'
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(listing) IS DISTINCT FROM 'ARRAY'
              OR len([item FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) > 0
                THEN 'wrong_shape'
            WHEN len(items) = 0 THEN 'empty'
            ELSE 'ok' END AS verdict,
       if(verdict = 'ok', items, []) AS records
FROM listed
