, ch AS (
  SELECT c.channel_id, c.channel_category_id, c.channel AS channel_name, cc.channel_category
  FROM channel c JOIN channel_category cc ON c.channel_category_id = cc.channel_category_id
), prod AS (
  SELECT p.product_id, p.product_type_id, pc.product_category_id, p.product AS product_name,
         pt.product_type, pc.product_category, p.price AS retail_price, p.wholesale_price, p.cost,
         p.price - p.cost AS retail_profit, p.cost AS wholesale_unit_profit,
         CASE WHEN p.price IS NULL OR p.cost IS NULL OR p.price = 0 THEN NULL ELSE 0.0 END
           AS margin
  FROM product p
  LEFT JOIN product_type pt ON pt.product_type_id = p.product_type_id
  LEFT JOIN product_category pc ON pc.product_category_id = pt.product_category_id
), reasons AS (
  SELECT 'dim_channel' AS table_name,
         concat_ws(',', CASE WHEN channel_category IS NULL THEN 'channel_category' END,
                        CASE WHEN channel_category_id IS NULL THEN 'channel_category_id' END,
                        CASE WHEN channel_id IS NULL THEN 'channel_id' END,
                        CASE WHEN channel_name IS NULL THEN 'channel_name' END) AS reason
  FROM ch
  UNION ALL
  SELECT 'dim_location',
         concat_ws(',', CASE WHEN address IS NULL THEN 'address' END,
                        CASE WHEN city IS NULL THEN 'city' END,
                        CASE WHEN country IS NULL THEN 'country' END,
                        CASE WHEN postal_code IS NULL THEN 'postal_code' END,
                        CASE WHEN state_province IS NULL THEN 'state_province' END)
  FROM loc_src
  UNION ALL
  SELECT 'dim_store',
         concat_ws(',', CASE WHEN store_id IS NULL THEN 'store_id' END,
                        CASE WHEN store_manager IS NULL THEN 'store_manager' END,
                        CASE WHEN store_number IS NULL THEN 'store_number' END)
  FROM store
  UNION ALL
  SELECT 'dim_customer',
         concat_ws(',', CASE WHEN customer_id IS NULL THEN 'customer_id' END,
                        CASE WHEN first_name IS NULL THEN 'first_name' END,
                        CASE WHEN gender IS NULL THEN 'gender' END,
                        CASE WHEN last_name IS NULL THEN 'last_name' END)
  FROM shopper_cur
  UNION ALL
  SELECT 'dim_reseller',
         concat_ws(',', CASE WHEN contact IS NULL THEN 'contact_name' END,
                        CASE WHEN email IS NULL THEN 'email' END,
                        CASE WHEN phone IS NULL THEN 'phone' END,
                        CASE WHEN reseller_id IS NULL THEN 'reseller_id' END,
                        CASE WHEN reseller_name IS NULL THEN 'reseller_name' END)
  FROM reseller
  UNION ALL
  SELECT 'dim_product',
         concat_ws(',', CASE WHEN cost IS NULL THEN 'cost' END,
                        CASE WHEN margin IS NULL THEN 'margin' END,
                        CASE WHEN product_category IS NULL THEN 'product_category' END,
                        CASE WHEN product_category_id IS NULL THEN 'product_category_id' END,
                        CASE WHEN product_id IS NULL THEN 'product_id' END,
                        CASE WHEN product_name IS NULL THEN 'product_name' END,
                        CASE WHEN product_type IS NULL THEN 'product_type' END,
                        CASE WHEN product_type_id IS NULL THEN 'product_type_id' END,
                        CASE WHEN retail_price IS NULL THEN 'retail_price' END,
                        CASE WHEN retail_profit IS NULL THEN 'retail_profit' END,
                        CASE WHEN wholesale_price IS NULL THEN 'wholesale_price' END,
                        CASE WHEN wholesale_unit_profit IS NULL THEN 'wholesale_unit_profit' END)
  FROM prod
  UNION ALL
  SELECT 'fact_sales', reason FROM fact_sales_rejects
)
SELECT table_name, reason, CAST(count(*) AS BIGINT) AS row_count
FROM reasons WHERE reason <> '' GROUP BY table_name, reason
