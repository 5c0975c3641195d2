SELECT payload_id, record_no, tenant, load_date,
       if(TRY_CAST(id AS DOUBLE) % 1 = 0, TRY_CAST(id AS BIGINT), NULL) AS sku,
       record ->> 'subjectName' AS subject
FROM (SELECT *, record ->> 'nmID' AS id FROM {{payload_records}} WHERE feed = 'catalog')
