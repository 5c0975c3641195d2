WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY tenant ORDER BY fetched_at)
                           + INTERVAL 10 MINUTE AS starts
    FROM fetch_log
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY tenant ORDER BY fetched_at) AS run
    FROM marked
)
SELECT tenant, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_fetches,
       count(*) FILTER (http_status = 429) AS n_throttled,
       count(*) FILTER (http_status IS NULL) AS n_timeouts
FROM numbered
GROUP BY tenant, run
