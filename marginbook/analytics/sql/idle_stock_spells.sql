WITH sale_days AS (
    SELECT DISTINCT tenant, sku, load_date AS sale_date FROM {{measured_lines}} WHERE sign = 1
),
idle AS (
    SELECT f.tenant, f.sku, load_date, storage, sale_date
    FROM (FROM {{daily_storage}} WHERE storage > 0 AND sku IS NOT NULL) f
    ASOF LEFT JOIN sale_days s ON s.tenant = f.tenant AND s.sku = f.sku AND load_date >= sale_date
    WHERE sale_date IS DISTINCT FROM load_date
),
marked AS (
    SELECT *, load_date - lag(load_date) OVER in_order > 3
                  OR sale_date > lag(load_date) OVER in_order AS breaks
    FROM idle
    WINDOW in_order AS (PARTITION BY tenant, sku ORDER BY load_date)
),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY tenant, sku ORDER BY load_date) AS spell
    FROM marked
)
SELECT tenant, sku, min(load_date) AS first_date, max(load_date) AS last_date,
       count(*) AS idle_days, sum(storage)::DOUBLE AS storage, max(sale_date) AS last_sale_date
FROM numbered
GROUP BY tenant, sku, spell
HAVING count(*) >= 14
