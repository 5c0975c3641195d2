-- The ledger records of saved responses, with the time they landed and money as decimals.
SELECT records.* EXCLUDE (retail_price_withdisc_rub, retail_amount, ppvz_for_pay, delivery_rub,
                          penalty, acceptance),
       COLUMNS(['retail_price_withdisc_rub', 'retail_amount', 'ppvz_for_pay', 'delivery_rub',
                'penalty', 'acceptance'])::DECIMAL(18, 6),
       landed_at
FROM {{ingest_ledger_json}} records JOIN feed_payloads USING (payload_id)
