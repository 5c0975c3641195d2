WITH loaded AS (
    SELECT payload_id, ppvz_for_pay AS amount FROM {{ingest_ledger_json}}
    UNION ALL SELECT payload_id, fee FROM {{ingest_fee_json}}
    UNION ALL SELECT payload_id, upd_sum FROM {{ingest_ad_charges_json}}
    UNION ALL SELECT payload_id, spend FROM {{ingest_ad_stats_json}}
),
sums AS (SELECT payload_id, sum(amount::DECIMAL(38, 6)) AS amount FROM loaded GROUP BY ALL)
SELECT tenant, load_date, feed, count(*) AS n_payloads,
       count(*) FILTER (verdict = 'empty') AS n_empty,
       count(*) FILTER (verdict IN ('malformed', 'wrong_shape')) AS n_rejected,
       sum(len(records))::BIGINT AS n_records, coalesce(sum(amount), 0)::DOUBLE AS control_total
FROM {{judged_payloads}} payloads LEFT JOIN sums USING (payload_id)
GROUP BY ALL
