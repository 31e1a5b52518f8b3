, versions AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY modified_date NULLS FIRST, created_date NULLS FIRST) AS n
  FROM (SELECT DISTINCT * FROM shopper)
), dated AS (
  SELECT h.sales_header_id, h.customer_id, CASE year(h.date) WHEN 13 THEN 2013 WHEN 14 THEN 2014 END AS year,
         make_date(CASE year(h.date) WHEN 13 THEN 2013 WHEN 14 THEN 2014 END, month(h.date), day(h.date)) AS day, l.amount
  FROM hdr h JOIN (SELECT sales_header_id, SUM(COALESCE(sales_amount, 0)) AS amount FROM dtl GROUP BY 1) l USING (sales_header_id)
), placed AS (
  SELECT d.*, v.country, v.state_province, v.city,
         row_number() OVER (PARTITION BY d.sales_header_id ORDER BY v.n DESC) AS choice
  FROM dated d JOIN versions v ON v.customer_id = d.customer_id
   AND (v.n = 1 OR CAST(v.modified_date AS DATE) <= d.day)
  WHERE d.year IS NOT NULL
)
SELECT country, state_province, city, CAST(year AS INTEGER) AS year, COUNT(*) AS sale_count,
       COUNT(DISTINCT customer_id) AS customer_count, CAST(SUM(amount) AS DECIMAL(28,2)) AS amount
FROM placed WHERE choice = 1 GROUP BY ALL
