WITH lines AS (
    SELECT * FROM {{measured_lines}}
    QUALIFY row_number() OVER (PARTITION BY rrd_id ORDER BY landed_at DESC) = 1
),
orders AS (
    SELECT tenant, date_trunc('month', min(load_date))::DATE AS month_start,
           CASE WHEN sum(sold_qty) > 0 THEN 'kept' WHEN sum(returned_qty) > 0 THEN 'returned'
                WHEN sum(refused_qty) > 0 THEN 'refused' ELSE 'open' END AS outcome,
           sum(payable) AS payable, sum(logistics) AS logistics
    FROM lines
    WHERE rid IS NOT NULL
    GROUP BY tenant, rid
)
SELECT tenant, month_start, outcome, count(*) AS n_orders,
       sum(payable)::DOUBLE AS payable, sum(logistics)::DOUBLE AS logistics
FROM orders
GROUP BY ALL
