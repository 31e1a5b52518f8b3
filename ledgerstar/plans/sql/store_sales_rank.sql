, g AS (
  SELECT s.store_key, s.store_number, l.state_province, s.year,
         CAST(sum(s.sale_amount) AS DECIMAL(28,2)) AS amount
  FROM sales s LEFT JOIN dim_location l ON l.location_key = s.store_location_key
  WHERE s.store_key > -1 AND s.date_key IS NOT NULL
  GROUP BY s.store_key, s.store_number, l.state_province, s.year
)
SELECT store_key, store_number, state_province, year, amount,
       CAST(rank() OVER (PARTITION BY state_province, year ORDER BY amount DESC) AS INTEGER)
         AS state_rank,
       CAST(rank() OVER (PARTITION BY year ORDER BY amount DESC) AS INTEGER) AS chain_rank
FROM g
