SELECT tenant, DATE '2025-04-30' - unnest(range(days_behind))::INT AS load_date,
       state = 'new' AS is_backfill
FROM {{resume_points}}
