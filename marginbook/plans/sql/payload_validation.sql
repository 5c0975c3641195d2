WITH payloads AS (
    SELECT *,
           CASE feed
               WHEN 'ledger' THEN [
                   'date_from', 'currency_name', 'subject_name', 'nm_id', 'barcode', 'brand_name',
                   'ts_name', 'supplier_oper_name', 'quantity', 'delivery_amount', 'return_amount',
                   'retail_price_withdisc_rub', 'retail_amount', 'ppvz_for_pay', 'delivery_rub',
                   'penalty', 'acceptance']
               WHEN 'storage' THEN ['nmId', 'warehousePrice']
               WHEN 'acceptance' THEN ['nmId', 'total']
               WHEN 'ad_charges' THEN ['advertId', 'paymentType', 'updSum']
               WHEN 'ad_stats' THEN ['advertId', 'days']
               WHEN 'catalog' THEN ['nmID', 'subjectName']
               ELSE []
           END AS required
    FROM {{judged_payloads}}
)
SELECT payload_id, tenant, load_date, feed, verdict, len(records) AS n_records,
       len([r FOR r IN records IF NOT list_has_all(json_keys(r), required)]) AS n_incomplete
FROM payloads
