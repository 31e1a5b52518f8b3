SELECT d.sales_detail_id,
       CAST(COALESCE(d.sales_amount, -1) AS DECIMAL(18,2)) AS sale_amount,
       CAST(COALESCE(d.sales_quantity, -1) AS BIGINT) AS sale_qty,
       CASE WHEN COALESCE(d.sales_quantity, -1) = 0 THEN NULL
            ELSE CAST(COALESCE(d.sales_amount, -1) AS DOUBLE) / COALESCE(d.sales_quantity, -1)
       END AS sale_unit_price,
       CAST(COALESCE(d.sales_amount, -1) AS DECIMAL(18,2)) AS sale_extended_cost,
       CAST(CASE WHEN p.product_key IS NULL OR d.sales_amount IS NULL OR d.sales_quantity IS NULL
                 THEN NULL
                 WHEN d.sales_amount = p.retail_price * d.sales_quantity
                 THEN d.sales_quantity * p.retail_profit
                 ELSE d.sales_quantity * p.wholesale_unit_profit END AS DECIMAL(18,2))
         AS sale_total_profit
FROM dtl d
LEFT JOIN (SELECT * FROM dim_product WHERE product_key > 0) p ON p.product_id = d.product_id
