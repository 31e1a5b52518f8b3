, a AS (
  SELECT product_key, year, month, CAST(sum(sale_qty) AS BIGINT) AS actual_qty
  FROM sales WHERE date_key IS NOT NULL AND product_key > -1 GROUP BY product_key, year, month
), t AS (
  SELECT t.product_key, dd.year, dd.month, CAST(sum(t.product_target_qty) AS BIGINT) AS target_qty
  FROM fact_product_target t JOIN dim_date dd ON dd.date_key = t.date_key
  WHERE t.product_key IS NOT NULL GROUP BY t.product_key, dd.year, dd.month
), j AS (
  SELECT COALESCE(a.product_key, t.product_key) AS product_key, COALESCE(a.year, t.year) AS year,
         COALESCE(a.month, t.month) AS month, a.actual_qty, t.target_qty
  FROM a FULL JOIN t ON a.product_key = t.product_key AND a.year = t.year AND a.month = t.month
)
SELECT j.product_key, p.product_id, j.year, j.month, j.actual_qty, j.target_qty
FROM j LEFT JOIN (SELECT * FROM dim_product WHERE product_key > 0) p
  ON p.product_key = j.product_key
