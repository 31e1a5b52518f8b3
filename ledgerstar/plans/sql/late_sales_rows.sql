, sale AS (
  SELECT DISTINCT sales_header_id,
         CASE WHEN year(date) IN (13, 14) THEN CAST(date + INTERVAL 2000 YEAR AS DATE)
              ELSE date END AS sale_date,
         created_date, date, channel_id, store_id, customer_id, reseller_id, created_by,
         modified_date, modified_by
  FROM sales_header WHERE date IS NOT NULL
)
SELECT sales_header_id, sale_date, created_date,
       CAST(date_diff('day', sale_date, CAST(created_date AS DATE)) AS INTEGER) AS delay_days
FROM sale
WHERE created_date > CAST(sale_date AS TIMESTAMP) + INTERVAL 30 DAY
