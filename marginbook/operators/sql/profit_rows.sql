-- The profit report in exact decimals. An ad share is rounded in whole millionths.
WITH days AS {{ad_allocation}},
fees AS (SELECT * FROM {{daily_storage}} f SEMI JOIN days USING (tenant, load_date)),
joined AS (
    SELECT coalesce(l.tenant, f.tenant) AS tenant,
           coalesce(l.load_date, f.load_date) AS load_date,
           coalesce(l.report_date, f.load_date) AS report_date,
           coalesce(l.sku, f.sku) AS sku,
           l.* EXCLUDE (tenant, load_date, report_date, sku),
           f.storage, l.tenant IS NULL AS storage_only, false AS residual
    FROM {{ledger_report}} l
    FULL JOIN fees f
      ON l.tenant = f.tenant AND l.load_date = f.load_date AND l.sku IS NOT DISTINCT FROM f.sku
    UNION ALL BY NAME
    SELECT tenant, load_date, load_date AS report_date, 'RUB' AS currency, 0 AS sku,
           false AS storage_only, true AS residual
    FROM days WHERE allocation = 'residual'
),
filled AS (
    SELECT tenant, load_date, report_date, currency, subject, sku, storage_only, residual,
           coalesce(COLUMNS(* EXCLUDE (tenant, load_date, report_date, currency, subject, sku,
                                       storage_only, residual)), 0)
    FROM joined
),
priced AS (
    SELECT r.*, allocation, ad_total, tax_rate, vat_rate, c.unit_cost AS listed_cost,
           (sales * 1000000)::HUGEINT * (ad_total * 1000000)::HUGEINT AS numerator,
           (total_sales * 1000000)::HUGEINT AS divisor
    FROM filled r
    JOIN days USING (tenant, load_date)
    JOIN tenants USING (tenant)
    LEFT JOIN {{mean_costs}} c ON c.tenant = r.tenant AND c.sku IS NOT DISTINCT FROM r.sku
)
SELECT tenant, load_date, report_date, currency, subject, sku,
       refused_qty, delivered_qty, sold_qty, returned_qty, sales, returns, gross_realized, realized,
       payable, logistics, penalties, acceptance, storage,
       CASE WHEN residual THEN ad_total
            WHEN divisor <= 0 THEN 0
            ELSE (sign(numerator) * ((2 * abs(numerator) + divisor) // (2 * divisor)))
                ::DECIMAL(30, 0) * 0.000001
       END AS ad_cost,
       CASE WHEN storage_only AND allocation <> 'residual' THEN 0
            ELSE payable - logistics - penalties - storage - ad_cost - acceptance END AS payout,
       round(realized * tax_rate, 6) AS tax,
       round(realized * vat_rate, 6) AS vat,
       coalesce(listed_cost, 0) AS unit_cost,
       unit_cost * sold_qty AS cogs,
       payout - cogs - tax AS profit_before_vat,
       profit_before_vat - vat AS profit_after_vat,
       sales - payable AS commission,
       residual
FROM priced
