WITH products AS (
    SELECT tenant, date_trunc('month', report_date)::DATE AS month_start, sku,
           sum(profit_after_vat) AS earned, sum(sales) AS revenue
    FROM {{profit_rows}}
    WHERE NOT residual AND sku <> 0
    GROUP BY ALL
)
SELECT tenant, month_start, if(earned > 0, 'best', 'worst') AS side,
       row_number() OVER (
           PARTITION BY tenant, month_start, side ORDER BY abs(earned) DESC, sku
       )::INT AS place,
       sku, earned::DOUBLE AS profit, revenue::DOUBLE AS sales
FROM products
WHERE earned <> 0
QUALIFY place <= 5
