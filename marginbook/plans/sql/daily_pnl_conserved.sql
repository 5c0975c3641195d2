WITH charged_once AS (
    SELECT * REPLACE (if(row_number() OVER product_day = 1, storage, 0) AS storage)
    FROM {{profit_rows}}
    WINDOW product_day AS (
        PARTITION BY tenant, load_date, sku, residual
        ORDER BY report_date, currency NULLS LAST, subject NULLS LAST
    )
),
paid AS (
    SELECT * REPLACE (payable - logistics - penalties - storage - ad_cost - acceptance AS payout)
    FROM charged_once
),
settled AS (
    SELECT * REPLACE (payout - cogs - tax AS profit_before_vat,
                      payout - cogs - tax - vat AS profit_after_vat)
    FROM paid
)
SELECT tenant, load_date, report_date, currency, subject, sku, COLUMNS('_qty$'),
       COLUMNS(* EXCLUDE (tenant, load_date, report_date, currency, subject, sku, refused_qty,
                          delivered_qty, sold_qty, returned_qty, residual))::DOUBLE,
       residual
FROM settled
