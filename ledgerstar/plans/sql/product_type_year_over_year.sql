, g AS (
  SELECT product_type, year, month, CAST(sum(sale_qty) AS BIGINT) AS qty,
         CAST(sum(sale_amount) AS DECIMAL(28,2)) AS amount
  FROM sales WHERE date_key IS NOT NULL GROUP BY product_type, year, month
)
SELECT g.product_type, g.year, g.month, g.qty, g.amount, p.qty AS prior_qty,
       p.amount AS prior_amount,
       CASE WHEN p.qty IS NULL OR p.qty = 0 THEN NULL
            ELSE CAST(g.qty - p.qty AS DOUBLE) * 100.0 / CAST(p.qty AS DOUBLE) END AS qty_growth_pct
FROM g LEFT JOIN g p ON p.product_type = g.product_type AND p.year + 1 = g.year
                    AND p.month = g.month
