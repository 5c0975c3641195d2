SELECT tenant, coalesce((upd_time + INTERVAL 3 HOUR)::DATE, load_date) AS business_date,
       coalesce(sum(if(payment_type IN ('Баланс', 'Счёт'), upd_sum, 0)), 0)::DOUBLE AS paid,
       coalesce(sum(if(payment_type IN ('Баланс', 'Счёт'), 0, upd_sum)), 0)::DOUBLE AS not_paid,
       count(*) AS n_charges
FROM ad_charges
GROUP BY ALL
