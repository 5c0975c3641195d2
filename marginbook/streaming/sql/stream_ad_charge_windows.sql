WITH placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, upd_time, TIMESTAMP '2000-01-01 03:00:00')
                  - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM ad_charges
    WHERE upd_time IS NOT NULL
)
SELECT tenant, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS n_charges,
       coalesce(sum(upd_sum), 0)::DOUBLE AS charged,
       coalesce(sum(upd_sum) FILTER (payment_type IN ('Баланс', 'Счёт')), 0)::DOUBLE AS paid
FROM placed
GROUP BY ALL
