WITH latest AS (
    SELECT * FROM catalog_pages
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY tenant)
)
SELECT tenant, snapshot_date, card.nm_id AS sku, card.subject_name AS subject
FROM (SELECT tenant, snapshot_date, unnest(cards) AS card FROM latest)
WHERE card IS NOT NULL
