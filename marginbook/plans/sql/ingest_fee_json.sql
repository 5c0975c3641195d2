SELECT payload_id, record_no, tenant, load_date, feed,
       if(TRY_CAST(id AS DOUBLE) % 1 = 0, TRY_CAST(id AS BIGINT), NULL) AS sku,
       TRY_CAST(record ->> if(feed = 'storage', 'warehousePrice', 'total') AS DECIMAL(18, 6))
           ::DOUBLE AS fee
FROM (SELECT *, record ->> 'nmId' AS id FROM {{payload_records}})
WHERE feed IN ('storage', 'acceptance')
