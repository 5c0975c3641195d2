SELECT * FROM {{daily_pnl}} report SEMI JOIN {{due_days}} due USING (tenant, load_date)
