, g AS (
  SELECT product_type, channel_name, year, month,
         CAST(sum(sale_amount) AS DECIMAL(28,2)) AS revenue,
         CAST(sum(sale_total_profit) AS DECIMAL(28,2)) AS profit
  FROM sales WHERE date_key IS NOT NULL
  GROUP BY product_type, channel_name, year, month
)
SELECT *, CASE WHEN revenue = 0 THEN NULL
               ELSE CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin
FROM g
