WITH starts AS (SELECT tenant, min(load_date) AS first_day FROM ledger_lines GROUP BY tenant),
launched AS (
    SELECT tenant, sku, sold_qty, sales, min(load_date) OVER (PARTITION BY tenant, sku) AS launch,
           date_trunc('week', launch)::DATE AS cohort_week,
           ((load_date - launch) // 7)::INT AS age_weeks
    FROM {{measured_lines}} lines JOIN starts USING (tenant)
    WHERE op_class = 'sale' AND sku IS NOT NULL
    QUALIFY launch - first_day >= 14
),
cohorts AS (
    SELECT cohort_week, count(DISTINCT (tenant, sku)) AS cohort_size FROM launched GROUP BY ALL
)
SELECT cohort_week, age_weeks, cohort_size, count(DISTINCT (tenant, sku)) AS n_selling,
       n_selling / cohort_size AS selling_share, sum(sold_qty)::BIGINT AS units,
       sum(sales)::DOUBLE AS sales
FROM launched JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, age_weeks, cohort_size
