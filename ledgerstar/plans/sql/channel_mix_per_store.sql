, g AS (
  SELECT store_key, store_number, year, channel_name,
         CAST(sum(sale_amount) AS DECIMAL(28,2)) AS amount
  FROM sales WHERE store_key > -1 AND date_key IS NOT NULL
  GROUP BY store_key, store_number, year, channel_name
)
SELECT *, CASE WHEN sum(amount) OVER (PARTITION BY store_key, year) = 0 THEN NULL
               ELSE CAST(amount AS DOUBLE) * 100.0
                    / CAST(sum(amount) OVER (PARTITION BY store_key, year) AS DOUBLE) END
         AS share_pct
FROM g
