SELECT tenant, load_date, COLUMNS(['total_sales', 'ad_total'])::DOUBLE, allocation,
       if(total_sales > 0, ad_total / total_sales, NULL) AS ad_ratio
FROM {{ad_allocation}}
