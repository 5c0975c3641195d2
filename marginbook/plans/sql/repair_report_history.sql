SELECT tenant, report_date, currency, subject, sku, line_no, sold_qty,
       COLUMNS(['sales', 'payout', 'profit_after_vat'])::DOUBLE,
       count(*) OVER earlier AS n_dropped,
       coalesce(sum(profit_after_vat) OVER earlier, 0)::DOUBLE AS profit_dropped
FROM {{report_rows}}
WINDOW versions AS (PARTITION BY tenant, report_date, currency, subject, sku),
       earlier AS (versions ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY line_no = max(line_no) OVER versions
