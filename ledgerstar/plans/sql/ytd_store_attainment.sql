, t AS (
  SELECT t.store_key, t.date_key, dd.year, t.sales_target_amount
  FROM fact_sales_target t JOIN dim_date dd ON dd.date_key = t.date_key WHERE t.store_key > -1
), yrs AS (SELECT DISTINCT store_key, year FROM t),
grid AS (SELECT y.store_key, dd.date_key, dd.date, dd.year FROM yrs y JOIN dim_date dd ON dd.year = y.year),
dt AS (SELECT store_key, date_key, CAST(sum(sales_target_amount) AS BIGINT) AS day_target
       FROM t GROUP BY store_key, date_key),
da AS (SELECT store_key, date_key, CAST(sum(sale_amount) AS DECIMAL(28,2)) AS day_amount
       FROM sales WHERE store_key > -1 AND date_key IS NOT NULL GROUP BY store_key, date_key),
j AS (
  SELECT g.store_key, g.date_key, g.date, g.year,
         CAST(COALESCE(da.day_amount, 0) AS DECIMAL(28,2)) AS day_amount,
         CAST(COALESCE(dt.day_target, 0) AS BIGINT) AS day_target
  FROM grid g LEFT JOIN da USING (store_key, date_key) LEFT JOIN dt USING (store_key, date_key)
)
SELECT store_key, date_key, day_amount,
       CAST(sum(day_amount) OVER (PARTITION BY store_key, year ORDER BY date
                                  ROWS UNBOUNDED PRECEDING) AS DECIMAL(28,2)) AS ytd_amount,
       day_target,
       CAST(sum(day_target) OVER (PARTITION BY store_key, year ORDER BY date
                                  ROWS UNBOUNDED PRECEDING) AS BIGINT) AS ytd_target
FROM j
