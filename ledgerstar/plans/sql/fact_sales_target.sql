SELECT * FROM fact_sales_target
