SELECT payload_id, (generate_subscripts(records, 1) - 1)::INT AS record_no,
       tenant, load_date, feed, landed_at, unnest(records) AS record
FROM {{judged_payloads}}
