SELECT store_name, store_number, product_type, product_category, day_name AS day,
       year_quarter, year, quarter,
       CAST(sum(sale_amount) AS DECIMAL(28,2)) AS total_sale_amount,
       CAST(sum(sale_amount) AS DOUBLE) / count(*) AS avg_sale_amount,
       CAST(sum(sale_qty) AS BIGINT) AS total_sale_qty,
       CAST(sum(sale_qty) AS DOUBLE) / count(*) AS avg_sale_qty
FROM sales WHERE store_number IN (5, 8)
GROUP BY store_name, store_number, product_type, product_category, day_name, year_quarter,
         year, quarter
