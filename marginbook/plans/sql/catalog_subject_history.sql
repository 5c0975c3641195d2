WITH snapshots AS (
    SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY snapshot_date) AS position
    FROM (SELECT DISTINCT tenant, snapshot_date FROM catalog_pages)
),
sightings AS (
    SELECT tenant, snapshot_date, card.nm_id AS sku, min(card.subject_name) AS subject
    FROM (SELECT tenant, snapshot_date, unnest(cards) AS card FROM catalog_pages)
    WHERE sku IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *,
           position - row_number() OVER (PARTITION BY tenant, sku, subject ORDER BY position) AS run
    FROM sightings JOIN snapshots USING (tenant, snapshot_date)
),
runs AS (
    SELECT tenant, sku, subject, run, min(snapshot_date) AS valid_from,
           max(position) + 1 AS position, count(*) AS n_snapshots
    FROM numbered
    GROUP BY ALL
)
SELECT tenant, sku, valid_from, snapshot_date AS valid_to, subject, n_snapshots
FROM runs LEFT JOIN snapshots USING (tenant, position)
