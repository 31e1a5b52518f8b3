SELECT 'dim_channel' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_channel
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_reseller', count(*) FROM dim_reseller
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'fact_sales_rejects', count(*) FROM fact_sales_rejects
UNION ALL SELECT 'fact_sales_target', count(*) FROM fact_sales_target
UNION ALL SELECT 'fact_product_target', count(*) FROM fact_product_target
