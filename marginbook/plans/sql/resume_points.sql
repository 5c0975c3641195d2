SELECT tenant, max(report_date) AS last_date, arg_max(report_date, line_no) AS last_row_date,
       coalesce(DATE '2025-05-01' - last_date - 1, 109)::INT AS days_behind,
       CASE WHEN last_date IS NULL THEN 'new' WHEN days_behind > 0 THEN 'behind'
            ELSE 'current' END AS state
FROM tenants LEFT JOIN {{report_rows}} reported USING (tenant)
GROUP BY tenant
