WITH products AS (
    SELECT tenant, sku, sum(sold_qty) AS units, sum(sales) AS revenue,
           sum(sales - commission - tax - vat) AS retained, sum(payable - payout + cogs) AS costs
    FROM {{profit_rows}}
    WHERE sku <> 0
    GROUP BY ALL
)
SELECT tenant, sku, units::BIGINT AS sold_qty, revenue / units AS mean_price,
       retained / revenue AS retained_share, costs / units AS costs_per_unit,
       if(retained > 0, mean_price * (costs / retained), NULL) AS break_even_price,
       if(retained > 0, (retained - costs) / retained, NULL) AS room_to_discount
FROM products
WHERE units > 0 AND revenue > 0
