WITH sold AS (
    SELECT tenant, sku, load_date, retail_price_withdisc_rub AS price, sum(sold_qty) AS units
    FROM {{priced_sales}}
    GROUP BY ALL
),
daily AS (
    SELECT tenant, sku, load_date, first(price ORDER BY units DESC, price) AS price,
           sum(units) AS units
    FROM sold
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(load_date) OVER in_order AS previous_date, lag(price) OVER in_order AS earlier,
           sum(units) OVER (in_order RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING) AS week_before,
           sum(units) OVER (in_order RANGE BETWEEN CURRENT ROW AND 6 FOLLOWING) AS week_after
    FROM daily
    WINDOW in_order AS (PARTITION BY tenant, sku ORDER BY load_date)
)
SELECT tenant, sku, load_date, previous_date, earlier::DOUBLE AS old_price,
       price::DOUBLE AS new_price, (price - earlier) / earlier AS price_change,
       coalesce(week_before, 0)::BIGINT AS units_before, week_after::BIGINT AS units_after
FROM steps
WHERE abs(price - earlier)::DECIMAL(38, 6) * 20 >= earlier
