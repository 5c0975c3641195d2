WITH checks AS (
    SELECT tenant, line_no,
           unnest(['realized', 'payout', 'cogs', 'profit_before_vat', 'profit_after_vat',
                   'commission']) AS figure,
           unnest([realized - gross_realized - returns,
                   payout - payable + logistics + penalties + storage + ad_cost + acceptance,
                   cogs - unit_cost * sold_qty,
                   profit_before_vat - payout + cogs + tax,
                   profit_after_vat - profit_before_vat + vat,
                   commission - sales + payable]) AS difference
    FROM {{report_rows}}
)
SELECT tenant, figure, count(difference) AS n_checked, count(*) FILTER (wrong) AS n_wrong,
       (sum(difference) FILTER (wrong))::DOUBLE AS net_difference,
       min(line_no) FILTER (wrong) AS first_line_no
FROM (SELECT *, abs(difference) >= 0.01 AS wrong FROM checks)
GROUP BY ALL
HAVING n_wrong > 0
