WITH newest AS (
    SELECT * FROM ledger_lines
    QUALIFY row_number() OVER (PARTITION BY rrd_id ORDER BY landed_at DESC) = 1
)
SELECT r.rrd_id AS return_id, r.tenant, r.rid, r.load_date AS return_date, s.rrd_id AS sale_id,
       s.load_date AS sale_date, (r.load_date - s.load_date)::INT AS days_to_return,
       (r.ppvz_for_pay - s.ppvz_for_pay)::DOUBLE AS excess_refund
FROM (FROM newest WHERE supplier_oper_name = 'Возврат') r
LEFT JOIN (FROM newest WHERE supplier_oper_name = 'Продажа') s
  ON s.tenant = r.tenant AND s.rid = r.rid AND (s.load_date, s.rrd_id) < (r.load_date, r.rrd_id)
QUALIFY row_number() OVER (PARTITION BY r.rrd_id ORDER BY s.load_date DESC, s.rrd_id DESC) = 1
