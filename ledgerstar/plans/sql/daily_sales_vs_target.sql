, sums AS (
  SELECT f.date_key, f.channel_key, f.store_key,
         CAST(sum(f.sale_amount) AS DECIMAL(28,2)) AS daily_sale_amount
  FROM fact_sales f JOIN dim_store s ON s.store_key = f.store_key
  WHERE s.store_number IN (5, 8)
  GROUP BY f.date_key, f.channel_key, f.store_key
)
SELECT x.channel_key, c.channel_name, x.store_key, s.store_name, s.store_number,
       dd.year, dd.month, dd.day, x.daily_sale_amount, t.sales_target_amount,
       CASE WHEN x.daily_sale_amount > t.sales_target_amount THEN 1 ELSE 0 END AS target_met
FROM sums x
JOIN fact_sales_target t ON t.date_key = x.date_key AND t.store_key = x.store_key
LEFT JOIN (SELECT * FROM dim_channel WHERE channel_key > 0) c ON c.channel_key = x.channel_key
JOIN dim_store s ON s.store_key = x.store_key
LEFT JOIN dim_date dd ON dd.date_key = x.date_key
