, a AS (
  SELECT reseller_key, year, CAST(sum(sale_amount) AS DECIMAL(28,2)) AS actual_amount
  FROM sales WHERE date_key IS NOT NULL AND reseller_key > -1 GROUP BY reseller_key, year
), t AS (
  SELECT t.reseller_key, dd.year, CAST(sum(t.sales_target_amount) AS BIGINT) AS target_amount
  FROM fact_sales_target t JOIN dim_date dd ON dd.date_key = t.date_key
  WHERE t.reseller_key > -1 GROUP BY t.reseller_key, dd.year
), j AS (
  SELECT COALESCE(a.reseller_key, t.reseller_key) AS reseller_key,
         COALESCE(a.year, t.year) AS year, a.actual_amount, t.target_amount
  FROM a FULL JOIN t ON a.reseller_key = t.reseller_key AND a.year = t.year
)
SELECT j.reseller_key, r.reseller_name, j.year, j.actual_amount, j.target_amount,
       CASE WHEN j.target_amount = 0 THEN NULL
            ELSE CAST(j.actual_amount AS DOUBLE) * 100.0 / CAST(j.target_amount AS DOUBLE) END
         AS attainment_pct
FROM j LEFT JOIN (SELECT * FROM dim_reseller WHERE reseller_key > 0) r
  ON r.reseller_key = j.reseller_key
