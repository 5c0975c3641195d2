SELECT tenant, load_date, advert_id, sku, coalesce(sum(spend), 0)::DOUBLE AS spend
FROM {{charged_spend}}
GROUP BY ALL
