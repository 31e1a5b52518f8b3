, a AS (
  SELECT store_key, year, month, CAST(sum(sale_amount) AS DECIMAL(28,2)) AS actual_amount
  FROM sales WHERE store_key > -1 AND date_key IS NOT NULL GROUP BY store_key, year, month
), t AS (
  SELECT t.store_key, dd.year, dd.month, CAST(sum(t.sales_target_amount) AS BIGINT) AS target_amount
  FROM fact_sales_target t JOIN dim_date dd ON dd.date_key = t.date_key
  WHERE t.store_key > -1 GROUP BY t.store_key, dd.year, dd.month
), j AS (
  SELECT COALESCE(a.store_key, t.store_key) AS store_key, COALESCE(a.year, t.year) AS year,
         COALESCE(a.month, t.month) AS month, a.actual_amount, t.target_amount
  FROM a FULL JOIN t ON a.store_key = t.store_key AND a.year = t.year AND a.month = t.month
)
SELECT j.store_key, s.store_number, j.year, j.month, j.actual_amount, j.target_amount,
       CASE WHEN j.target_amount = 0 THEN NULL
            ELSE CAST(j.actual_amount AS DOUBLE) * 100.0 / CAST(j.target_amount AS DOUBLE) END
         AS attainment_pct
FROM j LEFT JOIN (SELECT * FROM dim_store WHERE store_key > 0) s ON s.store_key = j.store_key
