SELECT tenant, date_trunc('month', load_date)::DATE AS month_start, warehouse,
       count(DISTINCT nm_id) AS n_skus, count(DISTINCT (nm_id, load_date)) AS product_days,
       coalesce(sum(warehouse_price), 0)::DOUBLE AS storage, storage / product_days AS daily_fee
FROM storage_fees
GROUP BY tenant, month_start, warehouse
