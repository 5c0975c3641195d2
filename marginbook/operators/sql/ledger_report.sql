WITH loaded AS {{loaded_days}},
entries AS (
    SELECT * FROM {{measured_lines}} lines JOIN loaded USING (tenant, load_date)
    UNION ALL BY NAME
    SELECT tenant, load_date, load_date AS report_date, 'RUB' AS currency, subject, sku
    FROM {{current_catalog}} cards JOIN loaded USING (tenant)
)
SELECT tenant, load_date, report_date, currency, subject, sku,
       coalesce(sum(COLUMNS('_qty$')), 0)::BIGINT,
       coalesce(sum(COLUMNS(['sales', 'returns', 'gross_realized', 'realized', 'payable',
                             'logistics', 'penalties', 'acceptance'])), 0)
FROM entries
GROUP BY ALL
