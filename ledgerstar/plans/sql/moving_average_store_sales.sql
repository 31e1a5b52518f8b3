, d AS (
  SELECT store_key, date, CAST(sum(sale_amount) AS DECIMAL(28,2)) AS day_amount
  FROM sales WHERE store_key > -1 AND date_key IS NOT NULL GROUP BY store_key, date
), span AS (SELECT store_key, min(date) AS a, max(date) AS b FROM d GROUP BY store_key),
grid AS (
  SELECT s.store_key, dd.date_key, dd.date FROM span s
  JOIN dim_date dd ON dd.date BETWEEN s.a AND s.b
), filled AS (
  SELECT g.store_key, g.date_key, g.date,
         CAST(COALESCE(d.day_amount, 0) AS DECIMAL(28,2)) AS day_amount
  FROM grid g LEFT JOIN d ON d.store_key = g.store_key AND d.date = g.date
)
SELECT store_key, date_key, day_amount,
       avg(CAST(day_amount AS DOUBLE)) OVER (PARTITION BY store_key ORDER BY date
                                             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled
