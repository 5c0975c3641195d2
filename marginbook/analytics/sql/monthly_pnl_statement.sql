SELECT CASE grouping(tenant, month_start, subject)
           WHEN 0 THEN 'subject' WHEN 1 THEN 'month' WHEN 3 THEN 'tenant' ELSE 'all' END AS grain,
       tenant, month_start, subject, sum(sold_qty)::BIGINT AS sold_qty,
       sum(COLUMNS(* EXCLUDE (tenant, month_start, subject, sold_qty)))::DOUBLE,
       if(sum(sales) > 0, sum(profit_after_vat) / sum(sales), NULL) AS margin
FROM (
    SELECT tenant, date_trunc('month', report_date)::DATE AS month_start, subject, sold_qty, sales,
           commission, logistics, penalties, acceptance, storage, ad_cost, payout, tax, vat, cogs,
           profit_after_vat
    FROM {{profit_rows}}
)
GROUP BY ROLLUP (tenant, month_start, subject)
HAVING count(*) > 0
