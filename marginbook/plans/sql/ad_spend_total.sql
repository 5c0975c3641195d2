WITH charged AS (
    SELECT tenant, load_date, count(DISTINCT advert_id) AS n_campaigns FROM ad_charges GROUP BY ALL
),
spent AS (SELECT tenant, load_date, sum(spend) AS spend FROM {{charged_spend}} GROUP BY ALL)
SELECT tenant, load_date, n_campaigns, coalesce(spend, 0)::DOUBLE AS ad_total
FROM charged LEFT JOIN spent USING (tenant, load_date)
