SELECT tenant, supplier_oper_name, op_class,
       CASE lower(trim(supplier_oper_name, ' '))
           WHEN 'продажа' THEN 'sale'
           WHEN 'возврат' THEN 'return'
           WHEN 'добровольная компенсация при возврате' THEN 'compensation'
           WHEN 'логистика' THEN 'logistics'
           ELSE 'other'
       END AS likely_class,
       count(*) AS n_lines,
       coalesce(sum(ppvz_for_pay) FILTER (op_class IN ('logistics', 'other')), 0)::DOUBLE
           AS unbooked_payable,
       coalesce(sum(retail_amount) FILTER (sign = 0), 0)::DOUBLE AS unbooked_retail,
       coalesce(sum(delivery_rub) FILTER (op_class <> 'logistics'), 0)::DOUBLE AS unbooked_logistics
FROM {{measured_lines}}
GROUP BY ALL
