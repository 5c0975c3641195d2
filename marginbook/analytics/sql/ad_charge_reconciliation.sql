SELECT tenant, load_date, advert_id, charged::DOUBLE AS charged, paid::DOUBLE AS paid,
       spend::DOUBLE AS spend, (charged - spend)::DOUBLE AS difference,
       CASE WHEN n_stats = 0 THEN 'charge_only' WHEN n_charges = 0 THEN 'stats_only'
            WHEN charged - spend BETWEEN -2 AND 2 THEN 'matched' ELSE 'differs' END AS status
FROM {{campaign_days}}
