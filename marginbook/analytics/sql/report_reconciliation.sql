WITH kept AS MATERIALIZED (
    SELECT * FROM {{report_rows}}
    QUALIFY line_no = max(line_no) OVER (PARTITION BY tenant, report_date, currency, subject, sku)
),
sides AS (
    SELECT *, 'old' AS side FROM kept
    UNION ALL BY NAME
    SELECT *, 'new' AS side FROM {{profit_rows}} report SEMI JOIN kept USING (tenant, report_date)
),
figures AS (
    SELECT tenant, report_date, coalesce(sku, 0) AS sku, side, unnest(range(21)) AS place,
           unnest(['refused_qty', 'delivered_qty', 'sold_qty', 'returned_qty', 'sales', 'returns',
                   'gross_realized', 'realized', 'payable', 'logistics', 'penalties', 'acceptance',
                   'storage', 'ad_cost', 'payout', 'tax', 'vat', 'cogs', 'profit_before_vat',
                   'profit_after_vat', 'commission']) AS figure,
           unnest([refused_qty, delivered_qty, sold_qty, returned_qty, sales, "returns",
                   gross_realized, realized, payable, logistics, penalties, acceptance,
                   storage, ad_cost, payout, tax, vat, cogs, profit_before_vat,
                   profit_after_vat, commission]::DECIMAL(38, 6)[]) AS amount
    FROM sides
),
sums AS (
    SELECT tenant, report_date, sku, place, figure,
           sum(coalesce(amount, 0)) FILTER (side = 'old') AS old_sum,
           sum(coalesce(amount, 0)) FILTER (side = 'new') AS new_sum
    FROM figures
    GROUP BY ALL
),
products AS (
    SELECT tenant, report_date, sku,
           string_agg(figure, ',' ORDER BY place) FILTER (abs(old_sum - new_sum) > 0.01) AS apart,
           max(old_sum) FILTER (figure = 'profit_after_vat')::DOUBLE AS old_profit,
           max(new_sum) FILTER (figure = 'profit_after_vat')::DOUBLE AS new_profit
    FROM sums
    GROUP BY ALL
)
SELECT products.tenant, report_date, sku,
       CASE WHEN load_date IS NULL THEN 'not_loaded' WHEN new_profit IS NULL THEN 'only_old'
            WHEN old_profit IS NULL THEN 'only_new' WHEN apart IS NULL THEN 'equal'
            ELSE 'differs' END AS status,
       if(old_profit + new_profit IS NULL, NULL, coalesce(apart, '')) AS differing,
       old_profit, new_profit
FROM products
LEFT JOIN {{loaded_days}} loaded ON loaded.tenant = products.tenant AND load_date = report_date
