WITH monthly AS (
    SELECT tenant, sku, date_trunc('month', load_date)::DATE AS month_start,
           sum(sold_qty) AS units, sum(sales) AS sales
    FROM {{priced_sales}}
    GROUP BY ALL
),
shifted AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM monthly),
pairs AS (
    SELECT tenant, month_start, o.sales AS earlier, n.sales AS later,
           ((2 * (o.sales * 1000000)::HUGEINT * n.units + o.units) // (2 * o.units))::DECIMAL(30, 0)
               * 0.000001 AS at_old_price
    FROM shifted o FULL JOIN monthly n USING (tenant, sku, month_start)
)
SELECT tenant, month_start, sum(earlier)::DOUBLE AS prior_sales, sum(later)::DOUBLE AS gross_sales,
       coalesce(sum(at_old_price - earlier), 0)::DOUBLE AS volume_effect,
       coalesce(sum(later - at_old_price), 0)::DOUBLE AS price_effect,
       sum(if(earlier IS NULL, later, 0))::DOUBLE AS gained_effect,
       sum(if(later IS NULL, -earlier, 0))::DOUBLE AS lost_effect
FROM pairs
GROUP BY ALL
HAVING count(earlier) > 0 AND count(later) > 0
