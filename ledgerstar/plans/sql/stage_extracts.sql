SELECT 'channel_category' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM channel_category
UNION ALL SELECT 'channel', count(*) FROM channel
UNION ALL SELECT 'product_category', count(*) FROM product_category
UNION ALL SELECT 'product_type', count(*) FROM product_type
UNION ALL SELECT 'product', count(*) FROM product
UNION ALL SELECT 'store', count(*) FROM store
UNION ALL SELECT 'reseller', count(*) FROM reseller
UNION ALL SELECT 'shopper', count(*) FROM shopper
UNION ALL SELECT 'sales_header', count(*) FROM sales_header
UNION ALL SELECT 'sales_detail', count(*) FROM sales_detail
UNION ALL SELECT 'sales_target', count(*) FROM sales_target
UNION ALL SELECT 'product_target', count(*) FROM product_target
