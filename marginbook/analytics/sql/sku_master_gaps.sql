WITH facts AS (
    SELECT tenant, sku, load_date, sold_qty, sales, 0 AS storage
    FROM {{measured_lines}} WHERE sign <> 0
    UNION ALL
    SELECT tenant, nm_id, load_date, 0, 0, coalesce(warehouse_price, 0) FROM storage_fees
),
products AS (
    SELECT tenant, sku, sum(sold_qty)::BIGINT AS sold_qty, sum(sales)::DOUBLE AS sales,
           sum(storage)::DOUBLE AS storage, max(load_date) AS last_seen
    FROM facts
    WHERE sku IS NOT NULL
    GROUP BY ALL
),
checked AS (
    SELECT tenant, sku,
           EXISTS (FROM {{current_catalog}} c WHERE c.tenant = p.tenant AND c.sku = p.sku)
               AS in_catalog,
           EXISTS (FROM {{mean_costs}} c WHERE c.tenant = p.tenant AND c.sku = p.sku
                                           AND unit_cost > 0) AS has_cost,
           sold_qty, sales, storage, last_seen
    FROM products p
)
SELECT * FROM checked WHERE NOT in_catalog OR NOT has_cost
