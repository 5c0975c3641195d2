SELECT tenant, load_date, advert_id, nm.nm_id AS sku, nm.spend
FROM (
    SELECT tenant, load_date, advert_id, unnest(app.nms) AS nm
    FROM (SELECT tenant, load_date, advert_id, unnest(stat_days[1].apps) AS app FROM ad_stats)
)
WHERE nm IS NOT NULL
