WITH fees AS (
    SELECT f.tenant, f.load_date, f.sku, f.storage AS fee, allocation, count(r.tenant) AS n
    FROM {{daily_storage}} f
    JOIN {{ad_allocation}} loaded USING (tenant, load_date)
    LEFT JOIN {{ledger_report}} r
      ON r.tenant = f.tenant AND r.load_date = f.load_date AND r.sku IS NOT DISTINCT FROM f.sku
    GROUP BY ALL
),
months AS (
    SELECT tenant, date_trunc('month', load_date)::DATE AS month_start, sum(fee) AS billed,
           sum(fee * greatest(n - 1, 0)) AS charged_again,
           sum(if(n = 0 AND allocation <> 'residual', fee, 0)) AS not_deducted,
           not_deducted - charged_again AS profit_overstated
    FROM fees
    GROUP BY tenant, month_start
)
SELECT tenant, month_start, COLUMNS(* EXCLUDE (tenant, month_start))::DOUBLE FROM months
