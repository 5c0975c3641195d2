SELECT tenant, load_date, nm_id AS sku,
       coalesce(sum(warehouse_price), 0) AS storage, count(*) AS n_lines
FROM storage_fees
GROUP BY ALL
