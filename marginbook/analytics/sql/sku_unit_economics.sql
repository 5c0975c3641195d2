WITH products AS (
    SELECT tenant, sku, sum(sold_qty) AS units, if(units > 0, units, NULL) AS divisor,
           sum(sales) AS revenue, sum(profit_after_vat) AS earned, sum(cogs) AS cogs,
           sum(commission + logistics + penalties + acceptance + storage) AS fees,
           sum(ad_cost) AS ads, sum(tax + vat) AS taxes
    FROM {{profit_rows}}
    WHERE NOT residual AND sku IS NOT NULL
    GROUP BY tenant, sku
)
SELECT tenant, sku, units::BIGINT AS sold_qty, revenue::DOUBLE AS sales, earned::DOUBLE AS profit,
       revenue / divisor AS price_per_unit, fees / divisor AS fees_per_unit,
       ads / divisor AS ads_per_unit, taxes / divisor AS taxes_per_unit,
       cogs / divisor AS cost_per_unit, earned / divisor AS profit_per_unit,
       if(revenue > 0, earned / revenue, NULL) AS margin,
       if(cogs > 0, earned / cogs, NULL) AS return_on_cost
FROM products
