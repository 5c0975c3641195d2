WITH records AS (SELECT *, count(*) OVER (PARTITION BY feed) AS n_feed FROM {{payload_records}}),
fields AS (SELECT *, unnest(list_distinct(json_keys(record))) AS field_name FROM records)
SELECT feed, field_name,
       CASE json_type(record, '$."' || field_name || '"')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
           WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN 'null' ELSE 'number'
       END AS json_type,
       count(*) AS n_records, count(DISTINCT payload_id) AS n_payloads,
       count(*) / max(n_feed) AS share, min(load_date) AS first_date, max(load_date) AS last_date
FROM fields
GROUP BY ALL
