WITH quarters AS (
    SELECT tenant, date_trunc('quarter', report_date)::DATE AS quarter_start,
           sum(gross_realized) AS gross_realized, sum(returns) AS returns,
           sum(realized) AS realized,
           round(sum(realized) * max(tax_rate), 6) AS tax,
           round(sum(realized) * max(vat_rate), 6) AS vat
    FROM {{measured_lines}} lines
    JOIN {{loaded_days}} loaded USING (tenant, load_date)
    JOIN tenants USING (tenant)
    GROUP BY tenant, quarter_start
)
SELECT tenant, quarter_start, COLUMNS(* EXCLUDE (tenant, quarter_start))::DOUBLE,
       (sum(realized) OVER so_far)::DOUBLE AS realized_ytd,
       (sum(tax) OVER so_far)::DOUBLE AS tax_ytd,
       (sum(vat) OVER so_far)::DOUBLE AS vat_ytd
FROM quarters
WINDOW so_far AS (PARTITION BY tenant, year(quarter_start) ORDER BY quarter_start)
