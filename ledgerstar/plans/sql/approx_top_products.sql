, c AS (SELECT product_id, CAST(count(*) AS BIGINT) AS approx_lines FROM sales_detail GROUP BY product_id)
SELECT product_id, approx_lines FROM c
WHERE product_id IS NOT NULL AND approx_lines * 100 >= (SELECT count(*) FROM sales_detail)
