WITH daily AS (
    SELECT tenant, sku, load_date, sum(sales) AS sales, sum(sold_qty) AS units
    FROM {{measured_lines}}
    WHERE sign <> 0 AND sku IS NOT NULL
    GROUP BY ALL
),
moving AS (
    SELECT tenant, sku, d.load_date, d.sales,
           sum(if(d.load_date - e.load_date < 7, e.sales, 0)) AS sales_7d,
           sum(if(d.load_date - e.load_date BETWEEN 7 AND 13, e.sales, 0)) AS sales_prior_7d,
           sum(e.sales) AS sales_28d, sum(e.units)::BIGINT AS qty_28d
    FROM daily d JOIN daily e USING (tenant, sku)
    WHERE d.load_date - e.load_date BETWEEN 0 AND 27
    GROUP BY ALL
)
SELECT tenant, sku, load_date, COLUMNS('^sales')::DOUBLE, qty_28d,
       if(sales_prior_7d > 0, (sales_7d - sales_prior_7d) / sales_prior_7d, NULL) AS growth
FROM moving
