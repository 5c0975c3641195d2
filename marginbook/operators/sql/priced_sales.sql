SELECT * FROM {{measured_lines}}
WHERE op_class = 'sale' AND sku IS NOT NULL AND sold_qty > 0 AND sales > 0
