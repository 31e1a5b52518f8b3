-- Null count of every required column of every extract.
SELECT 'channel' AS table_name, 'channel_id' AS column_name, CAST(count(*) - count(channel_id) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM channel
UNION ALL
SELECT 'channel' AS table_name, 'channel_category_id' AS column_name, CAST(count(*) - count(channel_category_id) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM channel
UNION ALL
SELECT 'channel' AS table_name, 'channel' AS column_name, CAST(count(*) - count(channel) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM channel
UNION ALL
SELECT 'channel_category' AS table_name, 'channel_category_id' AS column_name, CAST(count(*) - count(channel_category_id) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM channel_category
UNION ALL
SELECT 'channel_category' AS table_name, 'channel_category' AS column_name, CAST(count(*) - count(channel_category) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM channel_category
UNION ALL
SELECT 'product' AS table_name, 'product_id' AS column_name, CAST(count(*) - count(product_id) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM product
UNION ALL
SELECT 'product' AS table_name, 'product_type_id' AS column_name, CAST(count(*) - count(product_type_id) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM product
UNION ALL
SELECT 'product' AS table_name, 'product' AS column_name, CAST(count(*) - count(product) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM product
UNION ALL
SELECT 'product' AS table_name, 'price' AS column_name, CAST(count(*) - count(price) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM product
UNION ALL
SELECT 'product' AS table_name, 'cost' AS column_name, CAST(count(*) - count(cost) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM product
UNION ALL
SELECT 'product' AS table_name, 'wholesale_price' AS column_name, CAST(count(*) - count(wholesale_price) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM product
UNION ALL
SELECT 'product_type' AS table_name, 'product_type_id' AS column_name, CAST(count(*) - count(product_type_id) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM product_type
UNION ALL
SELECT 'product_type' AS table_name, 'product_category_id' AS column_name, CAST(count(*) - count(product_category_id) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM product_type
UNION ALL
SELECT 'product_type' AS table_name, 'product_type' AS column_name, CAST(count(*) - count(product_type) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM product_type
UNION ALL
SELECT 'product_category' AS table_name, 'product_category_id' AS column_name, CAST(count(*) - count(product_category_id) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM product_category
UNION ALL
SELECT 'product_category' AS table_name, 'product_category' AS column_name, CAST(count(*) - count(product_category) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM product_category
UNION ALL
SELECT 'store' AS table_name, 'store_id' AS column_name, CAST(count(*) - count(store_id) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM store
UNION ALL
SELECT 'store' AS table_name, 'store_number' AS column_name, CAST(count(*) - count(store_number) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM store
UNION ALL
SELECT 'store' AS table_name, 'store_manager' AS column_name, CAST(count(*) - count(store_manager) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM store
UNION ALL
SELECT 'store' AS table_name, 'address' AS column_name, CAST(count(*) - count(address) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM store
UNION ALL
SELECT 'store' AS table_name, 'city' AS column_name, CAST(count(*) - count(city) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM store
UNION ALL
SELECT 'store' AS table_name, 'postal_code' AS column_name, CAST(count(*) - count(postal_code) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM store
UNION ALL
SELECT 'store' AS table_name, 'state_province' AS column_name, CAST(count(*) - count(state_province) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM store
UNION ALL
SELECT 'store' AS table_name, 'country' AS column_name, CAST(count(*) - count(country) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM store
UNION ALL
SELECT 'reseller' AS table_name, 'reseller_id' AS column_name, CAST(count(*) - count(reseller_id) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM reseller
UNION ALL
SELECT 'reseller' AS table_name, 'reseller_name' AS column_name, CAST(count(*) - count(reseller_name) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM reseller
UNION ALL
SELECT 'reseller' AS table_name, 'contact' AS column_name, CAST(count(*) - count(contact) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM reseller
UNION ALL
SELECT 'reseller' AS table_name, 'phone' AS column_name, CAST(count(*) - count(phone) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM reseller
UNION ALL
SELECT 'reseller' AS table_name, 'email' AS column_name, CAST(count(*) - count(email) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM reseller
UNION ALL
SELECT 'reseller' AS table_name, 'address' AS column_name, CAST(count(*) - count(address) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM reseller
UNION ALL
SELECT 'reseller' AS table_name, 'city' AS column_name, CAST(count(*) - count(city) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM reseller
UNION ALL
SELECT 'reseller' AS table_name, 'postal_code' AS column_name, CAST(count(*) - count(postal_code) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM reseller
UNION ALL
SELECT 'reseller' AS table_name, 'state_province' AS column_name, CAST(count(*) - count(state_province) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM reseller
UNION ALL
SELECT 'reseller' AS table_name, 'country' AS column_name, CAST(count(*) - count(country) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM reseller
UNION ALL
SELECT 'shopper' AS table_name, 'customer_id' AS column_name, CAST(count(*) - count(customer_id) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'first_name' AS column_name, CAST(count(*) - count(first_name) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'last_name' AS column_name, CAST(count(*) - count(last_name) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'gender' AS column_name, CAST(count(*) - count(gender) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'address' AS column_name, CAST(count(*) - count(address) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'city' AS column_name, CAST(count(*) - count(city) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'postal_code' AS column_name, CAST(count(*) - count(postal_code) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'state_province' AS column_name, CAST(count(*) - count(state_province) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM shopper
UNION ALL
SELECT 'shopper' AS table_name, 'country' AS column_name, CAST(count(*) - count(country) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM shopper
UNION ALL
SELECT 'sales_header' AS table_name, 'sales_header_id' AS column_name, CAST(count(*) - count(sales_header_id) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM sales_header
UNION ALL
SELECT 'sales_detail' AS table_name, 'sales_detail_id' AS column_name, CAST(count(*) - count(sales_detail_id) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM sales_detail
UNION ALL
SELECT 'sales_detail' AS table_name, 'sales_quantity' AS column_name, CAST(count(*) - count(sales_quantity) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM sales_detail
UNION ALL
SELECT 'sales_target' AS table_name, 'year' AS column_name, CAST(count(*) - count(year) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM sales_target
UNION ALL
SELECT 'sales_target' AS table_name, 'target_sales_amount' AS column_name, CAST(count(*) - count(target_sales_amount) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM sales_target
UNION ALL
SELECT 'product_target' AS table_name, 'year' AS column_name, CAST(count(*) - count(year) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM product_target
UNION ALL
SELECT 'product_target' AS table_name, 'target_sales_qty' AS column_name, CAST(count(*) - count(target_sales_qty) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM product_target
