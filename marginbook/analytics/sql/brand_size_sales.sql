SELECT tenant, date_trunc('month', report_date)::DATE AS month_start, brand, size_name,
       sum(sold_qty)::BIGINT AS sold_qty, sum(returned_qty)::BIGINT AS returned_qty,
       sum(sales)::DOUBLE AS sales, sum(payable)::DOUBLE AS payable,
       count(DISTINCT sku) AS n_skus, count(DISTINCT barcode) AS n_barcodes
FROM {{measured_lines}}
WHERE sign <> 0
GROUP BY ALL
