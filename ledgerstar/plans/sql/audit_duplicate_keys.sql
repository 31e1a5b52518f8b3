-- Repeated and null natural keys of every extract.
SELECT 'channel_category' AS table_name, key_value, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT r) AS BIGINT) AS distinct_versions
FROM (SELECT CASE WHEN channel_category_id IS NULL THEN NULL ELSE concat_ws('|', CAST(channel_category_id AS VARCHAR)) END AS key_value, (channel_category_id IS NULL) AS is_null, r FROM channel_category r)
GROUP BY key_value, is_null HAVING is_null OR count(*) > 1
UNION ALL
SELECT 'channel' AS table_name, key_value, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT r) AS BIGINT) AS distinct_versions
FROM (SELECT CASE WHEN channel_id IS NULL THEN NULL ELSE concat_ws('|', CAST(channel_id AS VARCHAR)) END AS key_value, (channel_id IS NULL) AS is_null, r FROM channel r)
GROUP BY key_value, is_null HAVING is_null OR count(*) > 1
UNION ALL
SELECT 'product_category' AS table_name, key_value, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT r) AS BIGINT) AS distinct_versions
FROM (SELECT CASE WHEN product_category_id IS NULL THEN NULL ELSE concat_ws('|', CAST(product_category_id AS VARCHAR)) END AS key_value, (product_category_id IS NULL) AS is_null, r FROM product_category r)
GROUP BY key_value, is_null HAVING is_null OR count(*) > 1
UNION ALL
SELECT 'product_type' AS table_name, key_value, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT r) AS BIGINT) AS distinct_versions
FROM (SELECT CASE WHEN product_type_id IS NULL THEN NULL ELSE concat_ws('|', CAST(product_type_id AS VARCHAR)) END AS key_value, (product_type_id IS NULL) AS is_null, r FROM product_type r)
GROUP BY key_value, is_null HAVING is_null OR count(*) > 1
UNION ALL
SELECT 'product' AS table_name, key_value, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT r) AS BIGINT) AS distinct_versions
FROM (SELECT CASE WHEN product_id IS NULL THEN NULL ELSE concat_ws('|', CAST(product_id AS VARCHAR)) END AS key_value, (product_id IS NULL) AS is_null, r FROM product r)
GROUP BY key_value, is_null HAVING is_null OR count(*) > 1
UNION ALL
SELECT 'store' AS table_name, key_value, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT r) AS BIGINT) AS distinct_versions
FROM (SELECT CASE WHEN store_id IS NULL THEN NULL ELSE concat_ws('|', CAST(store_id AS VARCHAR)) END AS key_value, (store_id IS NULL) AS is_null, r FROM store r)
GROUP BY key_value, is_null HAVING is_null OR count(*) > 1
UNION ALL
SELECT 'reseller' AS table_name, key_value, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT r) AS BIGINT) AS distinct_versions
FROM (SELECT CASE WHEN reseller_id IS NULL THEN NULL ELSE concat_ws('|', CAST(reseller_id AS VARCHAR)) END AS key_value, (reseller_id IS NULL) AS is_null, r FROM reseller r)
GROUP BY key_value, is_null HAVING is_null OR count(*) > 1
UNION ALL
SELECT 'shopper' AS table_name, key_value, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT r) AS BIGINT) AS distinct_versions
FROM (SELECT CASE WHEN customer_id IS NULL THEN NULL ELSE concat_ws('|', CAST(customer_id AS VARCHAR)) END AS key_value, (customer_id IS NULL) AS is_null, r FROM shopper r)
GROUP BY key_value, is_null HAVING is_null OR count(*) > 1
UNION ALL
SELECT 'sales_header' AS table_name, key_value, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT r) AS BIGINT) AS distinct_versions
FROM (SELECT CASE WHEN sales_header_id IS NULL THEN NULL ELSE concat_ws('|', CAST(sales_header_id AS VARCHAR)) END AS key_value, (sales_header_id IS NULL) AS is_null, r FROM sales_header r)
GROUP BY key_value, is_null HAVING is_null OR count(*) > 1
UNION ALL
SELECT 'sales_detail' AS table_name, key_value, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT r) AS BIGINT) AS distinct_versions
FROM (SELECT CASE WHEN sales_detail_id IS NULL THEN NULL ELSE concat_ws('|', CAST(sales_detail_id AS VARCHAR)) END AS key_value, (sales_detail_id IS NULL) AS is_null, r FROM sales_detail r)
GROUP BY key_value, is_null HAVING is_null OR count(*) > 1
UNION ALL
SELECT 'sales_target' AS table_name, key_value, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT r) AS BIGINT) AS distinct_versions
FROM (SELECT CASE WHEN year IS NULL OR channel_name IS NULL OR target_name IS NULL THEN NULL ELSE concat_ws('|', CAST(year AS VARCHAR), CAST(channel_name AS VARCHAR), CAST(target_name AS VARCHAR)) END AS key_value, (year IS NULL OR channel_name IS NULL OR target_name IS NULL) AS is_null, r FROM sales_target r)
GROUP BY key_value, is_null HAVING is_null OR count(*) > 1
UNION ALL
SELECT 'product_target' AS table_name, key_value, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT r) AS BIGINT) AS distinct_versions
FROM (SELECT CASE WHEN product_id IS NULL OR year IS NULL THEN NULL ELSE concat_ws('|', CAST(product_id AS VARCHAR), CAST(year AS VARCHAR)) END AS key_value, (product_id IS NULL OR year IS NULL) AS is_null, r FROM product_target r)
GROUP BY key_value, is_null HAVING is_null OR count(*) > 1
