WITH fetches AS (
    SELECT *, (http_status IN (200, 204) OR (feed = 'ads' AND http_status = 400)) IS TRUE AS ok
    FROM fetch_log
    WHERE feed IN ('ads', 'ledger', 'storage')
),
feeds AS (
    SELECT tenant, load_date, feed, min(fetched_at) FILTER (ok) AS arrived_at,
           count(*) FILTER (NOT ok) AS failures
    FROM fetches
    GROUP BY ALL
),
daily AS (
    SELECT tenant, load_date, list(if(arrived_at IS NULL, '', feed)) AS arrived,
           if(count(arrived_at) = 3, max(arrived_at), NULL) AS ready_at,
           sum(failures)::BIGINT AS n_failures
    FROM feeds
    GROUP BY ALL
)
SELECT tenant, load_date,
       coalesce(array_to_string(
           [feed FOR feed IN ['ads', 'ledger', 'storage'] IF feed NOT IN arrived], ','), '')
           AS waiting_for,
       ready_at, n_failures
FROM daily
