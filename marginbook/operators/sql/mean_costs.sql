-- Decimal division isn't exact here, so the mean is rounded in whole millionths.
SELECT tenant, sku,
       (sign(millionths) * ((2 * abs(millionths) + n_costs) // nullif(2 * n_costs, 0)))
           ::DECIMAL(30, 0) * 0.000001 AS unit_cost,
       n_rows, n_costs
FROM (
    SELECT tenant, sku, (sum(unit_cost) * 1000000)::HUGEINT AS millionths,
           count(*) AS n_rows, count(unit_cost) AS n_costs
    FROM unit_costs
    GROUP BY ALL
)
