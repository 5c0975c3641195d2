WITH RECURSIVE weeks AS (
    SELECT *, row_number() OVER (PARTITION BY tenant ORDER BY week_start) AS position
    FROM (
        SELECT tenant, date_trunc('week', load_date)::DATE AS week_start, sum(payout) AS payout
        FROM {{profit_rows}}
        GROUP BY ALL
    )
),
carried AS (
    SELECT *, 0::DECIMAL(38, 6) AS debt_in FROM weeks WHERE position = 1
    UNION ALL
    SELECT w.*, greatest(c.debt_in - c.payout, 0)
    FROM carried c JOIN weeks w ON w.tenant = c.tenant AND w.position = c.position + 1
)
SELECT tenant, week_start, payout::DOUBLE AS payout, debt_in::DOUBLE AS debt_in,
       greatest(payout - debt_in, 0)::DOUBLE AS transferred,
       greatest(debt_in - payout, 0)::DOUBLE AS debt_out,
       (sum(greatest(payout - debt_in, 0)) OVER (PARTITION BY tenant ORDER BY week_start))::DOUBLE
           AS transferred_to_date
FROM carried
