SELECT tenant, load_date, advert_id, spend::DOUBLE AS spend, n_stats
FROM {{campaign_days}}
WHERE n_charges > 0 AND n_stats > 0
