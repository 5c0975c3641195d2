SELECT tenant, load_date, report_date, currency, subject, sku, COLUMNS('_qty$'),
       COLUMNS(['sales', 'returns', 'gross_realized', 'realized', 'payable', 'logistics',
                'penalties', 'acceptance'])::DOUBLE
FROM {{ledger_report}}
