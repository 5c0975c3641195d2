WITH versions AS (
    SELECT *, false AS incoming FROM ledger_lines
    UNION ALL BY NAME
    SELECT records.*, landed_at, true AS incoming
    FROM {{ingest_ledger_json}} records JOIN feed_payloads USING (payload_id)
    WHERE rrd_id IS NOT NULL
)
SELECT rrd_id, tenant, load_date, landed_at, nm_id, supplier_oper_name, quantity,
       COLUMNS(['retail_amount', 'ppvz_for_pay', 'delivery_rub'])::DOUBLE,
       CASE WHEN NOT incoming THEN 'kept'
            WHEN bool_and(incoming) OVER (PARTITION BY rrd_id) THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY rrd_id ORDER BY landed_at DESC, incoming DESC, payload_id DESC, record_no DESC
)
