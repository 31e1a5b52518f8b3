SELECT l.country, l.state_province, l.city, s.year,
       CAST(sum(s.sale_amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(sum(s.sale_qty) AS BIGINT) AS total_qty,
       CAST(sum(s.sale_total_profit) AS DECIMAL(28,2)) AS total_profit,
       CAST(count(*) AS BIGINT) AS line_count
FROM sales s LEFT JOIN dim_location l ON l.location_key = s.location_key
WHERE s.date_key IS NOT NULL
GROUP BY l.country, l.state_province, l.city, s.year
