SELECT * FROM fact_sales_rejects
