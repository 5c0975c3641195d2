SELECT tenant, line_no, report_date, currency, subject, sku, COLUMNS('_qty$'),
       COLUMNS(* EXCLUDE (tenant, line_no, report_date, currency, subject, sku, refused_qty,
                          delivered_qty, sold_qty, returned_qty))::DOUBLE
FROM {{report_rows}}
