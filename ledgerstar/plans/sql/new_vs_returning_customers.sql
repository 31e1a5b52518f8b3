, cs AS (
  SELECT s.store_key, s.year, s.month, c.customer_id,
         CAST(date_trunc('month', s.date) AS DATE) AS m
  FROM sales s JOIN dim_customer c ON c.customer_key = s.customer_key
  WHERE s.customer_key > -1 AND s.date_key IS NOT NULL
), first_ AS (SELECT customer_id, min(m) AS fm FROM cs GROUP BY customer_id),
v AS (SELECT DISTINCT cs.store_key, cs.year, cs.month, cs.customer_id, cs.m = f.fm AS is_new
      FROM cs JOIN first_ f USING (customer_id) WHERE cs.store_key > -1)
SELECT store_key, year, month,
       CAST(sum(CASE WHEN is_new THEN 1 ELSE 0 END) AS BIGINT) AS new_customers,
       CAST(sum(CASE WHEN is_new THEN 0 ELSE 1 END) AS BIGINT) AS returning_customers
FROM v GROUP BY store_key, year, month
