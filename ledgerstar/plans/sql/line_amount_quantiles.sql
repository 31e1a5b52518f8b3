, r AS (
  SELECT store_key, year, sale_amount,
         row_number() OVER (PARTITION BY store_key, year ORDER BY sale_amount) AS pos,
         count(*) OVER (PARTITION BY store_key, year) AS n
  FROM sales WHERE store_key > -1 AND date_key IS NOT NULL
)
SELECT store_key, year, CAST(n AS BIGINT) AS line_count,
       CAST(min(CASE WHEN pos * 100 >= 50 * n THEN sale_amount END) AS DECIMAL(18,2)) AS p50,
       CAST(min(CASE WHEN pos * 100 >= 90 * n THEN sale_amount END) AS DECIMAL(18,2)) AS p90,
       CAST(min(CASE WHEN pos * 100 >= 99 * n THEN sale_amount END) AS DECIMAL(18,2)) AS p99
FROM r GROUP BY store_key, year, n
