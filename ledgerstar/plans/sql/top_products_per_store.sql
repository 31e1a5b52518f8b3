, g AS (
  SELECT store_key, year, product_key, CAST(sum(sale_amount) AS DECIMAL(28,2)) AS amount
  FROM sales WHERE store_key > -1 AND date_key IS NOT NULL
  GROUP BY store_key, year, product_key
), r AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY store_key, year ORDER BY amount DESC) AS INTEGER)
           AS rank FROM g
)
SELECT r.store_key, r.year, r.product_key, p.product_name, r.amount, r.rank
FROM r LEFT JOIN dim_product p ON p.product_key = r.product_key
WHERE r.rank <= 10
