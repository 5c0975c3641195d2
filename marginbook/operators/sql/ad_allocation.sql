WITH sold AS (SELECT tenant, load_date, sum(sales) AS sales FROM {{measured_lines}} GROUP BY ALL),
spent AS (SELECT tenant, load_date, sum(spend) AS spend FROM {{charged_spend}} GROUP BY ALL)
SELECT tenant, load_date, coalesce(sales, 0) AS total_sales, coalesce(spend, 0) AS ad_total,
       CASE WHEN ad_total = 0 THEN 'none' WHEN total_sales > 0 THEN 'pro_rata'
            ELSE 'residual' END AS allocation
FROM {{loaded_days}} loaded
LEFT JOIN sold USING (tenant, load_date)
LEFT JOIN spent USING (tenant, load_date)
