WITH days AS (
    SELECT tenant,
           unnest(generate_series(min(load_date), DATE '2025-04-30', INTERVAL 1 DAY))::DATE
               AS load_date
    FROM fetch_log JOIN tenants USING (tenant)
    GROUP BY tenant
),
expected AS (SELECT *, unnest(['ledger', 'storage', 'acceptance', 'ads']) AS feed FROM days)
SELECT tenant, load_date, feed,
       CASE WHEN bool_or(http_status = 200) THEN 'ok'
            WHEN bool_or(http_status = 204 OR (http_status = 400 AND feed = 'ads')) THEN 'empty'
            WHEN count(fetch_id) > 0 THEN 'failed'
            ELSE 'missing' END AS status,
       count(fetch_id) AS n_attempts, max(fetched_at) AS last_fetched_at
FROM expected LEFT JOIN fetch_log USING (tenant, load_date, feed)
GROUP BY tenant, load_date, feed
