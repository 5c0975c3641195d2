WITH sold AS (
    SELECT tenant, load_date, sku, sum(sales) AS sales FROM {{measured_lines}} GROUP BY ALL
),
shares AS (
    -- In millionths: the whole part of each share, and the fraction that is left.
    SELECT *, (coalesce(sales, 0) * 1000000)::HUGEINT * (spend::DECIMAL(38, 6) * 1000000)::HUGEINT AS top,
           (sum(spend) OVER (PARTITION BY tenant, load_date, sku) * 1000000)::HUGEINT AS bottom,
           top // bottom AS whole, (top % bottom) / bottom AS fraction
    FROM {{charged_spend}} spent LEFT JOIN sold USING (tenant, load_date, sku)
    WHERE sku IS NOT NULL AND spend > 0
)
SELECT tenant, advert_id, count(DISTINCT load_date) AS n_days, count(DISTINCT sku) AS n_skus,
       sum(spend)::DOUBLE AS spend,
       round(sum(whole)::DECIMAL(36, 12) + fsum(fraction)::DECIMAL(24, 12))::DOUBLE / 1e6
           AS credited_sales,
       credited_sales / sum(spend) AS return_on_spend
FROM shares
GROUP BY tenant, advert_id
