WITH days AS (
    SELECT *, generate_subscripts(record -> '$.days[*]', 1) - 1 AS day_pos,
           unnest(record -> '$.days[*]') AS stat_day
    FROM {{payload_records}}
    WHERE feed = 'ad_stats'
),
apps AS (
    SELECT *, generate_subscripts(stat_day -> '$.apps[*]', 1) - 1 AS app_pos,
           unnest(stat_day -> '$.apps[*]') AS app
    FROM days
),
products AS (
    SELECT *, generate_subscripts(app -> '$.nms[*]', 1) - 1 AS nm_pos,
           unnest(app -> '$.nms[*]') AS nm
    FROM apps
),
numbers AS (
    SELECT *, [if(TRY_CAST(x AS DOUBLE) % 1 = 0, TRY_CAST(x AS BIGINT), NULL)
               FOR x IN [record ->> 'advertId', nm ->> 'nmId']] AS whole
    FROM products
    WHERE json_type(nm) = 'OBJECT'
)
SELECT payload_id, record_no, COLUMNS('_pos$')::INT, tenant, load_date,
       whole[1] AS advert_id, whole[2] AS sku,
       TRY_CAST(nm ->> 'sum' AS DECIMAL(18, 6))::DOUBLE AS spend
FROM numbers
