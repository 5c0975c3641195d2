WITH booked AS (
    SELECT tenant, date_trunc('month', load_date)::DATE AS month_start, sku, sum(acceptance) AS fee
    FROM {{measured_lines}}
    WHERE acceptance <> 0
    GROUP BY ALL
),
reported AS (
    SELECT tenant, date_trunc('month', load_date)::DATE AS month_start, nm_id AS sku,
           sum(total) AS fee
    FROM acceptance_fees
    WHERE total <> 0
    GROUP BY ALL
)
SELECT coalesce(b.tenant, r.tenant) AS tenant,
       coalesce(b.month_start, r.month_start) AS month_start,
       coalesce(b.sku, r.sku) AS sku,
       coalesce(b.fee, 0)::DOUBLE AS ledger_fee,
       coalesce(r.fee, 0)::DOUBLE AS report_fee,
       (coalesce(b.fee, 0) - coalesce(r.fee, 0))::DOUBLE AS difference,
       CASE WHEN r.fee IS NULL THEN 'ledger_only' WHEN b.fee IS NULL THEN 'report_only'
            WHEN b.fee = r.fee THEN 'matched' ELSE 'differs' END AS status
FROM booked b
FULL JOIN reported r
  ON b.tenant = r.tenant AND b.month_start = r.month_start AND b.sku IS NOT DISTINCT FROM r.sku
