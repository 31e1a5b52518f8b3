SELECT CASE grouping(year, quarter, month, product_category, product_type)
         WHEN 0 THEN 'type' WHEN 1 THEN 'category' WHEN 7 THEN 'quarter' WHEN 15 THEN 'year'
         ELSE 'all' END AS level,
       year, quarter, month, product_category, product_type,
       CAST(sum(sale_amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(sale_qty) AS BIGINT) AS total_qty,
       CAST(sum(sale_total_profit) AS DECIMAL(28,2)) AS total_profit,
       CAST(count(*) AS BIGINT) AS line_count
FROM sales
GROUP BY GROUPING SETS ((year, quarter, month, product_category, product_type),
                        (year, quarter, month, product_category), (year, quarter), (year), ())
