WITH weekly AS (
    SELECT subject, tenant, sku, date_trunc('week', load_date) AS week_start,
           ln(sum(sales) / sum(sold_qty)) AS x, ln(sum(sold_qty)) AS y
    FROM {{priced_sales}}
    WHERE subject IS NOT NULL
    GROUP BY ALL
),
centred AS (
    SELECT subject, tenant, sku, x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy
    FROM weekly
    WINDOW product AS (PARTITION BY subject, tenant, sku)
    QUALIFY count(*) OVER product >= 2
)
SELECT subject, count(DISTINCT (tenant, sku)) AS n_products, count(*) AS n_observations,
       if(sum(dx * dx) >= 1e-6, round(sum(dx * dy) / sum(dx * dx), 6) + 0, NULL) AS elasticity
FROM centred
GROUP BY subject
