SELECT payload_id, record_no, tenant, load_date,
       if(TRY_CAST(id AS DOUBLE) % 1 = 0, TRY_CAST(id AS BIGINT), NULL) AS advert_id,
       CASE WHEN moment SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
            THEN make_timestamp(epoch_us(TRY_CAST(moment AS TIMESTAMPTZ))) END AS upd_time,
       record ->> 'paymentType' AS payment_type,
       TRY_CAST(record ->> 'updSum' AS DECIMAL(18, 6))::DOUBLE AS upd_sum
FROM (
    SELECT *, record ->> 'advertId' AS id, record ->> 'updTime' AS moment FROM {{payload_records}}
)
WHERE feed = 'ad_charges'
