SELECT tenant, report_date, count(*) AS n_lines, sum(sold_qty)::BIGINT AS sold_qty,
       sum(COLUMNS(['sales', 'realized', 'payable', 'logistics', 'penalties']))::DOUBLE,
       max(landed_at) AS last_landed_at
FROM {{measured_lines}}
GROUP BY ALL
