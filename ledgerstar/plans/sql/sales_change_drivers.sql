, products AS (
  SELECT product_type, product_source_id,
         SUM(CASE WHEN year = 2013 THEN sale_amount ELSE 0 END) AS a0, SUM(CASE WHEN year = 2014 THEN sale_amount ELSE 0 END) AS a1,
         SUM(CASE WHEN year = 2013 THEN sale_qty ELSE 0 END) AS q0, SUM(CASE WHEN year = 2014 THEN sale_qty ELSE 0 END) AS q1
  FROM sales WHERE year IN (2013, 2014) AND month <= 10 GROUP BY 1, 2
), effects AS (
  SELECT product_type, CAST(SUM(a0) AS DECIMAL(28,2)) AS prior_amount, CAST(SUM(a1) AS DECIMAL(28,2)) AS amount,
         CAST(round(COALESCE(SUM(CAST((q1 - q0) * a0 AS DOUBLE) / q0) FILTER (q0 > 0 AND q1 > 0), 0), 2) AS DECIMAL(28,2)) AS volume_effect,
         CAST(COALESCE(SUM(a1 - a0) FILTER (NOT (q0 > 0 AND q1 > 0)), 0) AS DECIMAL(28,2)) AS assortment_effect
  FROM products GROUP BY 1
)
SELECT product_type, prior_amount, amount, volume_effect,
       CAST(amount - prior_amount - volume_effect - assortment_effect AS DECIMAL(28,2)) AS price_effect, assortment_effect
FROM effects
