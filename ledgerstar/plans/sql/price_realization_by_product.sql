SELECT d.product_id,
       CASE WHEN d.sales_amount = p.retail_price * d.sales_quantity THEN 'retail'
            WHEN d.sales_amount = p.wholesale_price * d.sales_quantity THEN 'wholesale'
            ELSE 'other' END AS band,
       CAST(count(*) AS BIGINT) AS line_count, CAST(sum(d.sales_quantity) AS BIGINT) AS units
FROM dtl d JOIN (SELECT * FROM dim_product WHERE product_key > 0) p ON p.product_id = d.product_id
WHERE d.sales_quantity IS NOT NULL AND d.sales_quantity > 0 AND d.sales_amount IS NOT NULL
GROUP BY 1, 2
