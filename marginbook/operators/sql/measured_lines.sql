-- Ledger lines with clean dimensions and exact signed measures.
WITH spellings AS (
    SELECT nm_id AS spelling FROM ledger_lines UNION SELECT barcode FROM ledger_lines
),
ids AS (
    SELECT spelling, TRY_CAST(value AS BIGINT) AS id
    FROM (SELECT spelling, TRY_CAST(spelling AS DECIMAL(38, 18)) AS value FROM spellings)
    WHERE regexp_full_match(spelling, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
      AND value = trunc(value)
),
classified AS (
    SELECT l.* EXCLUDE (barcode), skus.id AS sku, barcodes.id AS barcode,
           CASE supplier_oper_name
               WHEN 'Продажа' THEN 'sale'
               WHEN 'Возврат' THEN 'return'
               WHEN 'Добровольная компенсация при возврате' THEN 'compensation'
               WHEN 'Логистика' THEN 'logistics'
               ELSE 'other'
           END AS op_class,
           CASE op_class WHEN 'sale' THEN 1 WHEN 'return' THEN -1 ELSE 0 END AS sign,
           CASE WHEN regexp_full_match(date_from, '\d{4}-\d\d-\d\d')
                THEN TRY_CAST(date_from AS DATE) END AS own_date
    FROM ledger_lines l
    LEFT JOIN ids skus ON skus.spelling = l.nm_id
    LEFT JOIN ids barcodes ON barcodes.spelling = l.barcode
)
SELECT * EXCLUDE (acceptance),
       coalesce(own_date, load_date) AS report_date,
       currency_name AS currency,
       subject_name AS subject,
       upper(replace(brand_name, 'ß', 'ss')) AS brand,
       ts_name AS size_name,
       coalesce(return_amount, 0) AS refused_qty,
       coalesce(delivery_amount, 0) AS delivered_qty,
       sign * coalesce(quantity, 0) AS sold_qty,
       (sign = -1)::INT * coalesce(quantity, 0) AS returned_qty,
       coalesce(sold_qty * retail_price_withdisc_rub::DECIMAL(38, 6), 0) AS sales,
       coalesce(if(sign = -1, -retail_amount, 0), 0) AS returns,
       coalesce(if(sign = 1, retail_amount, 0), 0) AS gross_realized,
       gross_realized + returns AS realized,
       coalesce(if(op_class = 'compensation', 1, sign) * ppvz_for_pay, 0) AS payable,
       coalesce(if(op_class = 'logistics', delivery_rub, 0), 0) AS logistics,
       coalesce(penalty, 0) AS penalties,
       coalesce(acceptance, 0) AS acceptance
FROM classified
