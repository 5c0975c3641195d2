-- The journal of three nights. SQL can't read workbooks, so their means come as workbook_costs.
-- Each account's days of one night are reported as if they were an account of their own.
WITH nights AS (
    SELECT DATE '2025-05-01' + n::INT AS night, night + INTERVAL 3 HOURS AS moment
    FROM range(3) r(n)
),
judged AS MATERIALIZED (SELECT * EXCLUDE (records) FROM {{judged_payloads}}),
ledgers AS (
    SELECT tenant, load_date, fetched_at AS came_at
    FROM fetch_log WHERE feed = 'ledger' AND http_status IN (200, 204)
    UNION ALL
    SELECT tenant, load_date, landed_at
    FROM judged WHERE feed = 'ledger' AND verdict IN ('ok', 'empty')
),
ready AS (
    SELECT tenant, load_date, min(night) AS ready_on
    FROM ledgers JOIN nights ON came_at < moment AND load_date < night GROUP BY ALL
),
due AS (
    SELECT tenant, DATE '2025-05-02' - unnest(range(days_behind + 2))::INT AS load_date
    FROM {{resume_points}}
),
schedule AS MATERIALIZED (
    SELECT tenant, load_date, ready_on, count_if(ready_on IS NULL) OVER so_far AS n_open,
           if(n_open = 0, max(ready_on) OVER so_far, NULL) AS night, tenant || night AS account
    FROM due LEFT JOIN ready USING (tenant, load_date)
    WINDOW so_far AS (PARTITION BY tenant ORDER BY load_date)
),
taken AS (SELECT tenant, load_date, account, moment FROM schedule JOIN nights USING (night)),
runs AS (SELECT DISTINCT tenant, account, moment FROM taken),
used AS MATERIALIZED (
    SELECT payload_id, tenant, load_date, feed
    FROM judged JOIN taken USING (tenant, load_date)
    WHERE verdict = 'ok' AND landed_at < moment
      AND feed IN ('ad_charges', 'ad_stats', 'ledger', 'storage')
),
seen_lines AS (
    SELECT * FROM ledger_lines ANTI JOIN (FROM used WHERE feed = 'ledger') USING (tenant, load_date)
    UNION ALL BY NAME
    SELECT * EXCLUDE (landed_at) FROM {{landed_lines}} SEMI JOIN used USING (payload_id)
),
seen_fees AS (
    FROM storage_fees ANTI JOIN (FROM used WHERE feed = 'storage') USING (tenant, load_date)
    UNION ALL BY NAME
    SELECT tenant, load_date, sku AS nm_id, fee::DECIMAL(18, 6) AS warehouse_price
    FROM {{ingest_fee_json}} SEMI JOIN used USING (payload_id)
),
seen_charges AS (
    FROM ad_charges ANTI JOIN (FROM used WHERE feed = 'ad_charges') USING (tenant, load_date)
    UNION ALL BY NAME
    FROM {{ingest_ad_charges_json}} SEMI JOIN used USING (payload_id)
),
seen_stats AS (
    SELECT * FROM ad_stats ANTI JOIN (FROM used WHERE feed = 'ad_stats') USING (tenant, load_date)
    UNION ALL BY NAME
    SELECT tenant, load_date, advert_id,
           [{apps: [{nms: [{nm_id: sku, spend: spend::DECIMAL(18, 6)}]}]}] AS stat_days
    FROM {{ingest_ad_stats_json}} SEMI JOIN used USING (payload_id) WHERE day_pos = 0
),
landed_cards AS (
    SELECT account, sku, subject
    FROM {{ingest_catalog_json}} JOIN judged USING (payload_id, tenant, load_date)
    JOIN runs USING (tenant)
    WHERE landed_at < moment
    QUALIFY load_date = max(load_date) OVER (PARTITION BY account)
),
seen_cards AS (
    FROM landed_cards
    UNION ALL
    SELECT account, sku, subject
    FROM {{current_catalog}} JOIN runs USING (tenant) ANTI JOIN landed_cards USING (account)
),
uploads AS (
    SELECT account, sku, unit_cost
    FROM workbook_costs JOIN cost_workbooks USING (tenant) JOIN runs USING (tenant)
    WHERE uploaded_at < moment
),
seen_costs AS (
    FROM uploads
    UNION ALL
    SELECT account, sku, unit_cost
    FROM unit_costs JOIN runs USING (tenant) ANTI JOIN uploads USING (account)
),
rates AS (FROM tenants JOIN runs USING (tenant)),
sums AS (
    WITH tenants AS (SELECT * REPLACE (account AS tenant) FROM rates),
    fetch_log AS (SELECT account AS tenant, load_date, 'ledger' feed, 200 http_status FROM taken),
    ledger_lines AS (
        SELECT * REPLACE (account AS tenant) FROM seen_lines JOIN taken USING (tenant, load_date)
        WHERE landed_at IS NULL OR landed_at < moment
    ),
    storage_fees AS (
        SELECT * REPLACE (account AS tenant) FROM seen_fees JOIN taken USING (tenant, load_date)
    ),
    ad_charges AS (
        SELECT * REPLACE (account AS tenant) FROM seen_charges JOIN taken USING (tenant, load_date)
    ),
    ad_stats AS (
        SELECT * REPLACE (account AS tenant) FROM seen_stats JOIN taken USING (tenant, load_date)
    ),
    catalog_pages AS (
        SELECT account AS tenant, 0 AS snapshot_date, [{nm_id: sku, subject_name: subject}] AS cards
        FROM seen_cards
    ),
    unit_costs AS (SELECT account AS tenant, sku, unit_cost FROM seen_costs)
    SELECT tenant AS account, load_date, count(*) AS n, sum(COLUMNS(['cogs', 'profit_after_vat']))
    FROM {{profit_rows}} GROUP BY ALL
),
feeds AS (
    SELECT tenant, load_date, string_agg(DISTINCT feed, ',' ORDER BY feed) AS names
    FROM used GROUP BY ALL
)
SELECT tenant, load_date,
       CASE WHEN n_open = 0 THEN 'loaded' WHEN n_open = 1 AND ready_on IS NULL THEN 'blocking'
            ELSE 'waiting' END AS state,
       night AS loaded_on, if(n_open = 0, coalesce(names, ''), NULL) AS landed_feeds,
       if(n_open = 0, coalesce(n, 0), NULL) AS n_rows,
       if(n_open = 0, coalesce(COLUMNS(['cogs', 'profit_after_vat']), 0), NULL)::DOUBLE
FROM schedule LEFT JOIN sums USING (account, load_date) LEFT JOIN feeds USING (tenant, load_date)
