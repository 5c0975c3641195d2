-- The pending days that no day without a ledger precedes.
SELECT tenant, load_date
FROM {{pending_days}} pending LEFT JOIN {{loaded_days}} loaded USING (tenant, load_date)
QUALIFY bool_and(loaded.tenant IS NOT NULL) OVER (PARTITION BY tenant ORDER BY load_date)
