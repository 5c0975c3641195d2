WITH RECURSIVE lines AS (FROM {{measured_lines}} WHERE sku <> 0),
products AS (SELECT tenant, sku, sum(sales) AS sales FROM lines GROUP BY ALL),
listings AS (SELECT DISTINCT tenant, sku, barcode FROM lines WHERE barcode <> 0),
links AS (
    SELECT DISTINCT tenant, a.sku, b.sku AS neighbour
    FROM listings a JOIN listings b USING (tenant, barcode)
),
reach AS (
    SELECT tenant, sku AS origin, sku FROM products
    UNION
    SELECT tenant, origin, neighbour FROM reach JOIN links USING (tenant, sku)
),
members AS (SELECT tenant, sku, min(origin) AS group_sku FROM reach GROUP BY ALL)
SELECT tenant, sku, group_sku, count(*) OVER same AS group_size,
       (sum(sales) OVER same)::DOUBLE AS group_sales
FROM members JOIN products USING (tenant, sku)
WINDOW same AS (PARTITION BY tenant, group_sku)
