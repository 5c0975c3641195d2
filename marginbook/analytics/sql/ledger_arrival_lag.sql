SELECT tenant, lag_days, count(*) AS n_lines, sum(sales)::DOUBLE AS sales,
       max(landed) AS share_landed
FROM (
    SELECT tenant, sales, (landed_at::DATE - load_date)::INT AS lag_days,
           cume_dist() OVER (PARTITION BY tenant ORDER BY lag_days) AS landed
    FROM {{measured_lines}}
)
GROUP BY ALL
