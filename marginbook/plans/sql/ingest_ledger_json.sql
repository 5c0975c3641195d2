WITH texts AS (
    SELECT *,
           record ->> ['date_from', 'currency_name', 'subject_name', 'nm_id', 'barcode',
                       'brand_name', 'ts_name', 'supplier_oper_name'] AS labels,
           record ->> ['rrd_id', 'quantity', 'delivery_amount', 'return_amount'] AS counts,
           record ->> ['retail_price_withdisc_rub', 'retail_amount', 'ppvz_for_pay',
                       'delivery_rub', 'penalty', 'acceptance'] AS amounts
    FROM {{payload_records}}
    WHERE feed = 'ledger'
),
numbers AS (
    SELECT *,
           [if(TRY_CAST(x AS DOUBLE) % 1 = 0, TRY_CAST(x AS BIGINT), NULL) FOR x IN counts]
               AS whole,
           [TRY_CAST(x AS DECIMAL(18, 6))::DOUBLE FOR x IN amounts] AS money
    FROM texts
)
SELECT payload_id, record_no, tenant, load_date, whole[1] AS rrd_id, labels[1] AS date_from,
       labels[2] AS currency_name, labels[3] AS subject_name, labels[4] AS nm_id,
       labels[5] AS barcode, labels[6] AS brand_name, labels[7] AS ts_name,
       labels[8] AS supplier_oper_name, whole[2] AS quantity, whole[3] AS delivery_amount,
       whole[4] AS return_amount, money[1] AS retail_price_withdisc_rub, money[2] AS retail_amount,
       money[3] AS ppvz_for_pay, money[4] AS delivery_rub, money[5] AS penalty,
       money[6] AS acceptance
FROM numbers
