SELECT tenant,
       nullif(trim(regexp_replace(regexp_replace(lower(bonus_type_name), '[0-9]+', '#', 'g'),
                                  '[ \t\n\r]+', ' ', 'g'), ' '), '') AS reason,
       count(*) AS n_lines,
       sum(greatest(penalty, 0))::DOUBLE AS charged,
       sum(least(penalty, 0))::DOUBLE AS reversed,
       sum(penalty)::DOUBLE AS net_penalty,
       min(load_date) AS first_date, max(load_date) AS last_date
FROM ledger_lines
WHERE penalty <> 0
GROUP BY ALL
