SELECT s.store_key, s.year, s.month,
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS distinct_customers,
       CAST(count(DISTINCT s.sales_header_id) AS BIGINT) AS sales
FROM sales s LEFT JOIN (SELECT * FROM dim_customer WHERE customer_key > 0) c
  ON c.customer_key = s.customer_key
WHERE s.store_key > -1 AND s.date_key IS NOT NULL
GROUP BY s.store_key, s.year, s.month
