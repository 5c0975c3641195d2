WITH checked AS (
    SELECT tenant, load_date, rrd_id,
           sku IS NULL AS n_bad_sku,
           own_date IS NULL AS n_bad_date,
           report_date <> load_date AS n_other_date,
           currency IS DISTINCT FROM 'RUB' AS n_not_rub,
           sign <> 0 AND (quantity IS NULL OR retail_price_withdisc_rub IS NULL
                          OR retail_amount IS NULL OR ppvz_for_pay IS NULL) AS n_missing_amount,
           landed_at::DATE - load_date >= 2 AS n_late,
           n_bad_sku OR n_bad_date OR n_other_date OR n_not_rub OR n_missing_amount OR n_late
               AS n_flagged
    FROM {{measured_lines}}
)
SELECT tenant, date_trunc('month', load_date)::DATE AS month_start, count(*) AS n_rows,
       count_if(COLUMNS('^n_'))::BIGINT, count(*) - count(DISTINCT rrd_id) AS n_repeats
FROM checked
GROUP BY ALL
