SELECT rrd_id, tenant, load_date, report_date, currency, subject, sku, barcode, brand, size_name,
       op_class, COLUMNS('_qty$'),
       COLUMNS(['sales', 'returns', 'gross_realized', 'realized', 'payable', 'logistics',
                'penalties', 'acceptance'])::DOUBLE
FROM {{measured_lines}}
