WITH charges AS (
    SELECT tenant, load_date, advert_id, count(*) AS n_charges, sum(upd_sum) AS charged,
           sum(upd_sum) FILTER (payment_type IN ('Баланс', 'Счёт')) AS paid
    FROM ad_charges
    GROUP BY ALL
),
listed AS (SELECT tenant, load_date, advert_id, count(*) AS n_stats FROM ad_stats GROUP BY ALL),
spent AS (SELECT tenant, load_date, advert_id, sum(spend) AS spend FROM {{flat_stats}} GROUP BY ALL)
SELECT tenant, load_date, advert_id,
       coalesce(COLUMNS(['n_charges', 'n_stats', 'charged', 'paid', 'spend']), 0)
FROM listed
LEFT JOIN spent USING (tenant, load_date, advert_id)
FULL JOIN charges USING (tenant, load_date, advert_id)
WHERE advert_id IS NOT NULL
