SELECT * FROM {{flat_stats}} stats SEMI JOIN ad_charges USING (tenant, load_date, advert_id)
