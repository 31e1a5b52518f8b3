, a AS (
  SELECT channel_key, year, CAST(sum(sale_amount) AS DECIMAL(28,2)) AS actual_amount
  FROM sales WHERE date_key IS NOT NULL GROUP BY channel_key, year
), t AS (
  SELECT t.channel_key, dd.year, CAST(sum(t.sales_target_amount) AS BIGINT) AS target_amount
  FROM fact_sales_target t JOIN dim_date dd ON dd.date_key = t.date_key
  GROUP BY t.channel_key, dd.year
), j AS (
  SELECT COALESCE(a.channel_key, t.channel_key) AS channel_key, COALESCE(a.year, t.year) AS year,
         a.actual_amount, t.target_amount
  FROM a FULL JOIN t ON a.channel_key IS NOT DISTINCT FROM t.channel_key AND a.year = t.year
)
SELECT j.channel_key, c.channel_name, j.year, j.actual_amount, j.target_amount
FROM j LEFT JOIN (SELECT * FROM dim_channel WHERE channel_key > 0) c ON c.channel_key = j.channel_key
