WITH monthly AS (
    SELECT tenant, sku, date_trunc('month', report_date)::DATE AS month_start,
           sum(COLUMNS('_qty$'))::BIGINT, sum(logistics)::DOUBLE AS logistics
    FROM {{measured_lines}}
    WHERE sku <> 0
    GROUP BY ALL
)
SELECT tenant, sku, month_start, delivered_qty, refused_qty, returned_qty, sold_qty, logistics,
       if(delivered_qty > 0, refused_qty / delivered_qty, NULL) AS refusal_rate,
       if(delivered_qty > 0, sold_qty / delivered_qty, NULL) AS buyout_rate,
       if(sold_qty + returned_qty > 0, returned_qty / (sold_qty + returned_qty), NULL)
           AS return_rate,
       if(sold_qty > 0, logistics / sold_qty, NULL) AS logistics_per_unit
FROM monthly
