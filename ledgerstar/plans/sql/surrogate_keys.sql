SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS surrogate_key
FROM (SELECT DISTINCT customer_id FROM shopper WHERE customer_id IS NOT NULL)
