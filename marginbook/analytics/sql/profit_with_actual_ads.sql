WITH entries AS (
    SELECT tenant, load_date, sku, ad_cost, 0 AS spend, profit_after_vat AS profit
    FROM {{profit_rows}}
    UNION ALL
    SELECT tenant, load_date, sku, 0, coalesce(spend, 0), 0
    FROM {{charged_spend}} spent JOIN {{loaded_days}} loaded USING (tenant, load_date)
)
SELECT tenant, date_trunc('month', load_date)::DATE AS month_start, sku,
       sum(ad_cost)::DOUBLE AS allocated_ads, sum(spend)::DOUBLE AS actual_ads,
       sum(profit)::DOUBLE AS reported_profit,
       sum(profit + ad_cost - spend)::DOUBLE AS actual_profit,
       reported_profit > 0 AND actual_profit < 0 AS turns_to_loss
FROM entries
GROUP BY tenant, month_start, sku
