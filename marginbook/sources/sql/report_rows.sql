-- The usable lines of the existing CSV reports, with money in exact decimals.
WITH split AS (
    SELECT tenant, line_no,
           [nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS f
    FROM report_lines
),
numbers AS (
    SELECT *,
           [if(TRY_CAST(x AS DOUBLE) % 1 = 0, TRY_CAST(x AS BIGINT), NULL) FOR x IN f] AS whole,
           [TRY_CAST(TRY_CAST(x AS DECIMAL(38, 24)) AS DECIMAL(18, 6)) FOR x IN f] AS money
    FROM split
    WHERE len(f) = 26 AND regexp_full_match(f[1], '\d{4}-\d\d-\d\d')
)
SELECT tenant, line_no, TRY_CAST(f[1] AS DATE) AS report_date, f[2] AS currency, f[3] AS subject,
       whole[4] AS sku, whole[5] AS refused_qty, whole[6] AS delivered_qty, whole[7] AS sold_qty,
       whole[8] AS returned_qty, money[9] AS sales, money[10] AS returns,
       money[11] AS gross_realized, money[12] AS realized, money[13] AS payable,
       money[14] AS logistics, money[15] AS penalties, money[16] AS acceptance,
       money[17] AS storage, money[18] AS ad_cost, money[19] AS payout, money[20] AS tax,
       money[21] AS vat, money[22] AS unit_cost, money[23] AS cogs, money[24] AS profit_before_vat,
       money[25] AS profit_after_vat, money[26] AS commission
FROM numbers
WHERE report_date IS NOT NULL
