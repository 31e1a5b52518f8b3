, g AS (
  SELECT s.year, s.store_key, s.store_name, s.store_number, l.city, l.state_province,
         s.product_type, CAST(sum(s.sale_amount) AS DECIMAL(28,2)) AS yearly_sale_amount,
         CAST(sum(s.sale_qty) AS BIGINT) AS yearly_sale_qty
  FROM sales s LEFT JOIN dim_location l ON l.location_key = s.store_location_key
  WHERE s.store_number > -1 AND s.product_type IN ('Men''s Casual', 'Women''s Casual')
  GROUP BY s.year, s.store_key, s.store_name, s.store_number, l.city, l.state_province,
           s.product_type
)
SELECT store_key, store_name, store_number, year, city, state_province, product_type,
       yearly_sale_amount,
       CAST(yearly_sale_amount AS DOUBLE) * 100.0
         / CAST(sum(yearly_sale_amount) OVER (PARTITION BY year) AS DOUBLE) AS sale_amount_pct,
       yearly_sale_qty,
       CAST(yearly_sale_qty AS DOUBLE) * 100.0
         / CAST(sum(yearly_sale_qty) OVER (PARTITION BY year) AS DOUBLE) AS sale_qty_pct
FROM g
