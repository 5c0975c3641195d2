SELECT * REPLACE (unit_cost::DOUBLE AS unit_cost) FROM {{mean_costs}}
