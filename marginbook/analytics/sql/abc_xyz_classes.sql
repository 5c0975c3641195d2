WITH lines AS {{measured_lines}},
products AS (
    SELECT tenant, sku, sum(sales) AS revenue FROM lines WHERE sku IS NOT NULL
    GROUP BY ALL HAVING revenue > 0
),
calendar AS (
    SELECT tenant, unnest(generate_series(date_trunc('week', min(load_date)), max(load_date),
                                          INTERVAL 7 DAY))::DATE AS week_start
    FROM ledger_lines
    GROUP BY tenant
),
weekly AS (
    SELECT tenant, sku, date_trunc('week', load_date)::DATE AS week_start, sum(sold_qty) AS units
    FROM lines WHERE op_class = 'sale'
    GROUP BY ALL
),
demand AS (
    SELECT tenant, sku, revenue, avg(coalesce(units, 0)) AS mean_units,
           stddev_pop(coalesce(units, 0)) AS deviation
    FROM products JOIN calendar USING (tenant) LEFT JOIN weekly USING (tenant, sku, week_start)
    GROUP BY ALL
),
ranked AS (
    SELECT *, sum(revenue) OVER (PARTITION BY tenant ORDER BY revenue DESC, sku) - revenue AS ahead,
           sum(revenue) OVER (PARTITION BY tenant) AS overall
    FROM demand
)
SELECT tenant, sku, revenue::DOUBLE AS sales, ahead / overall AS share_before,
       CASE WHEN ahead < 0.8 * overall THEN 'A' WHEN ahead < 0.95 * overall THEN 'B'
            ELSE 'C' END AS abc,
       if(mean_units > 0, round(deviation / mean_units, 6), NULL) AS variation,
       CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1 THEN 'Y' ELSE 'Z' END AS xyz
FROM ranked
