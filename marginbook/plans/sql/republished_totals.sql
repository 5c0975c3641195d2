-- The reports' totals after corrections. The workbooks' mean costs come as workbook_costs.
WITH merged AS (
    SELECT * FROM (FROM ledger_lines UNION ALL BY NAME FROM {{landed_lines}})
    WHERE rrd_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY rrd_id ORDER BY landed_at DESC, payload_id DESC NULLS LAST, record_no DESC
    )
),
in_force AS (
    FROM workbook_costs UNION ALL BY NAME FROM unit_costs ANTI JOIN workbook_costs USING (tenant)
),
corrected AS (
    WITH ledger_lines AS (FROM merged), unit_costs AS (SELECT tenant, sku, unit_cost FROM in_force)
    SELECT * FROM {{profit_rows}} report SEMI JOIN {{due_days}} due USING (tenant, load_date)
)
SELECT tenant, report_date, count(*) AS n_rows, coalesce(sum(sold_qty), 0)::BIGINT AS sold_qty,
       coalesce(sum(COLUMNS(['sales', 'payout', 'cogs', 'profit_after_vat'])), 0)::DOUBLE
FROM (FROM {{report_rows}} UNION ALL BY NAME FROM corrected)
GROUP BY ALL
