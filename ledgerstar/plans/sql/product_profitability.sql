, g AS (
  SELECT product_key, product_name, year, CAST(sum(sale_amount) AS DECIMAL(28,2)) AS revenue,
         CAST(sum(sale_total_profit) AS DECIMAL(28,2)) AS profit,
         CAST(sum(sale_qty) AS BIGINT) AS units
  FROM sales WHERE product_key > -1 AND date_key IS NOT NULL
  GROUP BY product_key, product_name, year
)
SELECT product_key, product_name, year, revenue, profit, units,
       CASE WHEN revenue = 0 THEN NULL ELSE CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END
         AS realised_margin,
       CAST(rank() OVER (PARTITION BY year ORDER BY profit DESC) AS INTEGER) AS profit_rank
FROM g
