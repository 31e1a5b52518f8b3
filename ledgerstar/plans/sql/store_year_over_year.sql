, g AS (
  SELECT store_key, store_number, year, month, CAST(sum(sale_amount) AS DECIMAL(28,2)) AS amount
  FROM sales WHERE store_key > -1 AND date_key IS NOT NULL
  GROUP BY store_key, store_number, year, month
)
SELECT g.store_key, g.store_number, g.year, g.month, g.amount, p.amount AS prior_amount,
       CASE WHEN p.amount IS NULL OR p.amount = 0 THEN NULL
            ELSE CAST(g.amount - p.amount AS DOUBLE) * 100.0 / CAST(p.amount AS DOUBLE) END
         AS growth_pct
FROM g LEFT JOIN g p ON p.store_key = g.store_key AND p.year + 1 = g.year AND p.month = g.month
