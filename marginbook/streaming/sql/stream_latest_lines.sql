SELECT rrd_id, tenant, load_date, landed_at, min(landed_at) OVER line AS first_landed_at,
       count(DISTINCT landed_at) OVER line AS n_versions, nm_id, supplier_oper_name, quantity,
       ppvz_for_pay::DOUBLE AS ppvz_for_pay, delivery_rub::DOUBLE AS delivery_rub
FROM ledger_lines
WINDOW line AS (PARTITION BY rrd_id)
QUALIFY row_number() OVER (line ORDER BY landed_at DESC) = 1
