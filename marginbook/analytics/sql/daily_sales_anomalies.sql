WITH daily AS (
    SELECT tenant, load_date, coalesce(sum(sales), 0)::DECIMAL(36, 8) AS sales
    FROM {{loaded_days}} loaded LEFT JOIN {{measured_lines}} lines USING (tenant, load_date)
    GROUP BY ALL
),
history AS (
    SELECT d.*, e.sales AS earlier,
           median(e.sales) OVER (PARTITION BY d.tenant, d.load_date) AS usual
    FROM daily d JOIN daily e ON e.tenant = d.tenant AND d.load_date - e.load_date BETWEEN 1 AND 28
),
judged AS (
    SELECT tenant, load_date, sales, usual, count(*) AS n_history,
           median(abs(earlier - usual)) AS deviation
    FROM history
    GROUP BY ALL
)
SELECT tenant, load_date, sales::DOUBLE AS sales, n_history, usual::DOUBLE AS median_sales,
       deviation::DOUBLE AS spread,
       CASE WHEN deviation > 0 AND sales > usual + 5 * deviation THEN 'high'
            WHEN deviation > 0 AND sales < usual - 5 * deviation THEN 'low'
            ELSE 'normal' END AS verdict
FROM judged
WHERE n_history >= 14
