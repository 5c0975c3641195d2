WITH days AS (
    SELECT *, count(*) FILTER (status IN ('ok', 'empty'))
                  OVER (PARTITION BY tenant, feed ORDER BY load_date) AS good_days_so_far
    FROM {{feed_status}}
)
SELECT tenant, feed, min(load_date) AS first_date, max(load_date) AS last_date, count(*) AS n_days,
       count(*) FILTER (status = 'failed') AS n_failed, sum(n_attempts)::BIGINT AS n_attempts,
       last_date = DATE '2025-04-30' AS ongoing
FROM days
WHERE status IN ('failed', 'missing')
GROUP BY tenant, feed, good_days_so_far
