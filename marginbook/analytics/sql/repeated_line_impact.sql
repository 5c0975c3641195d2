SELECT tenant, date_trunc('month', load_date)::DATE AS month_start, count(*) AS n_superseded,
       sum(sold_qty)::BIGINT AS excess_sold_qty, sum(sales)::DOUBLE AS excess_sales,
       sum(payable)::DOUBLE AS excess_payable, sum(logistics)::DOUBLE AS excess_logistics
FROM (
    SELECT * FROM {{measured_lines}}
    QUALIFY row_number() OVER (PARTITION BY rrd_id ORDER BY landed_at DESC) > 1
)
GROUP BY ALL
