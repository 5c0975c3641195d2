WITH days AS (
    SELECT tenant, unnest([DATE '2025-05-01', DATE '2025-05-02']) AS load_date FROM tenants
),
due AS (
    SELECT *, unnest(['ledger', 'storage', 'ad_charges']) AS feed, true AS due FROM days
    UNION ALL
    SELECT *, 'ad_stats', true
    FROM days SEMI JOIN (FROM {{ingest_ad_charges_json}} WHERE advert_id IS NOT NULL) charges
    USING (tenant, load_date)
),
found AS (
    SELECT j.tenant, j.load_date, j.feed, count(*) AS files, sum(strlen(body)) AS bytes,
           count(*) FILTER (verdict IN ('malformed', 'wrong_shape')) AS bad,
           count(*) FILTER (verdict = 'ok') AS good,
           count(DISTINCT body) FILTER (verdict = 'ok') AS contents
    FROM {{judged_payloads}} j JOIN feed_payloads USING (payload_id)
    GROUP BY ALL
)
SELECT tenant, load_date, feed, due.due IS NOT NULL AS expected,
       CASE WHEN files IS NULL THEN 'missing' WHEN bad = files THEN 'failed'
            WHEN bad > 0 THEN 'partial' WHEN good > 0 THEN 'ok' ELSE 'empty' END AS status,
       coalesce(files, 0) AS n_files, coalesce(bytes, 0)::BIGINT AS n_bytes,
       coalesce(bad, 0) AS n_rejected, coalesce(good - contents, 0) AS n_copies
FROM due FULL JOIN found USING (tenant, load_date, feed)
