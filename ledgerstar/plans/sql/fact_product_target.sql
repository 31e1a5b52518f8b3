SELECT * FROM fact_product_target
