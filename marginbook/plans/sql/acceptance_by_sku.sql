SELECT tenant, load_date, nm_id AS sku,
       coalesce(sum(total), 0)::DOUBLE AS acceptance_fee, count(*) AS n_lines
FROM acceptance_fees
GROUP BY ALL
