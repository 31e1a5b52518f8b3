, act AS (
  SELECT DISTINCT c.customer_id, CAST(date_trunc('month', s.date) AS DATE) AS activity_month
  FROM sales s JOIN dim_customer c ON c.customer_key = s.customer_key
  WHERE s.customer_key > -1 AND s.date_key IS NOT NULL
), first_ AS (SELECT customer_id, min(activity_month) AS cohort_month FROM act GROUP BY customer_id),
sizes AS (SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size FROM first_ GROUP BY cohort_month)
SELECT f.cohort_month, a.activity_month,
       CAST(date_diff('month', f.cohort_month, a.activity_month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_customers, z.cohort_size
FROM act a JOIN first_ f USING (customer_id) JOIN sizes z USING (cohort_month)
GROUP BY f.cohort_month, a.activity_month, z.cohort_size
