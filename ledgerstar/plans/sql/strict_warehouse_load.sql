, candidates AS (
  SELECT 'dim_channel' AS table_name, c.channel_id IS NULL OR c.channel IS NULL OR cc.channel_category IS NULL AS bad
  FROM channel c JOIN channel_category cc ON c.channel_category_id = cc.channel_category_id
  UNION ALL
  SELECT 'dim_location', address IS NULL OR city IS NULL OR postal_code IS NULL OR state_province IS NULL OR country IS NULL
  FROM (SELECT DISTINCT * FROM loc_src)
  UNION ALL
  SELECT 'dim_store', s.store_id IS NULL OR s.store_number IS NULL OR s.store_manager IS NULL
  FROM store s JOIN dim_location l ON l.location_key > 0 AND l.address = s.address
  UNION ALL
  SELECT 'dim_customer', c.customer_id IS NULL OR c.first_name IS NULL OR c.last_name IS NULL OR c.gender IS NULL
  FROM shopper_cur c JOIN dim_location l ON l.location_key > 0 AND l.address = c.address
  UNION ALL
  SELECT 'dim_reseller', r.reseller_id IS NULL OR r.reseller_name IS NULL OR r.contact IS NULL OR r.phone IS NULL OR r.email IS NULL
  FROM reseller r JOIN dim_location l ON l.location_key > 0 AND l.address = r.address
  UNION ALL
  SELECT 'dim_product', p.product_id IS NULL OR p.product IS NULL OR pt.product_type IS NULL OR pc.product_category IS NULL
    OR p.price IS NULL OR p.price = 0 OR p.cost IS NULL OR p.wholesale_price IS NULL
  FROM product p LEFT JOIN product_type pt ON pt.product_type_id = p.product_type_id
  LEFT JOIN product_category pc ON pc.product_category_id = pt.product_category_id
  UNION ALL
  SELECT 'fact_sales', sales_detail_id IS NULL OR sale_unit_price IS NULL OR sale_total_profit IS NULL OR sales_header_id IS NULL
  FROM fact_rows
  UNION ALL SELECT 'fact_sales_target', sales_target_amount IS NULL FROM fact_sales_target
  UNION ALL SELECT 'fact_product_target', product_target_qty IS NULL FROM fact_product_target
)
SELECT table_name, COUNT(*) AS candidate_count, COUNT(*) FILTER (bad) AS null_count, COUNT(*) FILTER (bad) = 0 AS loaded
FROM candidates GROUP BY table_name
