WITH sellers AS (
    SELECT subject, tenant, sum(sales) AS revenue,
           (sum(sales - payable) * 1000000)::HUGEINT * 1000000 AS kept,
           (sum(sales) * 1000000)::HUGEINT AS sold
    FROM {{measured_lines}}
    WHERE op_class = 'sale' AND subject IS NOT NULL AND sales > 0 AND payable > 0
    GROUP BY ALL
),
rates AS (SELECT *, sign(kept) * ((2 * abs(kept) + sold) // (2 * sold)) AS millionths FROM sellers)
SELECT subject, tenant, revenue::DOUBLE AS sales, millionths / 1e6 AS commission_rate,
       median(millionths) OVER peers / 1e6 AS median_rate,
       count(*) OVER peers AS n_tenants,
       rank() OVER (peers ORDER BY millionths) - 1 AS n_cheaper,
       revenue * ((millionths - median(millionths) OVER peers) / 1e6) AS excess_commission
FROM rates
WINDOW peers AS (PARTITION BY subject)
