SELECT c.customer_id, CAST(date_diff('day', max(s.date), DATE '2014-10-31') AS INTEGER) AS recency_days,
       CAST(count(DISTINCT s.sales_header_id) AS BIGINT) AS frequency,
       CAST(sum(s.sale_amount) AS DECIMAL(28,2)) AS monetary
FROM sales s JOIN dim_customer c ON c.customer_key = s.customer_key
WHERE s.customer_key > -1 AND s.date_key IS NOT NULL AND s.date <= DATE '2014-10-31'
GROUP BY c.customer_id
