WITH lines AS (
    SELECT *, date_trunc('month', report_date)::DATE AS month_start,
           sum(sales) OVER (PARTITION BY tenant, month_start) AS month_sales
    FROM {{measured_lines}}
)
SELECT tenant, month_start, currency, count(*) AS n_lines, sum(sales)::DOUBLE AS sales,
       sum(payable)::DOUBLE AS payable,
       if(max(month_sales) > 0, sum(sales) / max(month_sales), NULL) AS share_of_sales
FROM lines
WHERE currency IS DISTINCT FROM 'RUB'
GROUP BY tenant, month_start, currency
