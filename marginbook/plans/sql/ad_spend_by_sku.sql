SELECT tenant, load_date, sku, coalesce(sum(spend), 0)::DOUBLE AS ad_spend,
       count(DISTINCT advert_id) AS n_campaigns
FROM {{charged_spend}}
GROUP BY ALL
