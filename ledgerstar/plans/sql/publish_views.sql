SELECT 'dim_channel_v' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_channel
UNION ALL SELECT 'dim_location_v', count(*) FROM dim_location
UNION ALL SELECT 'dim_store_v', count(*) FROM dim_store
UNION ALL SELECT 'dim_customer_v', count(*) FROM dim_customer
UNION ALL SELECT 'dim_reseller_v', count(*) FROM dim_reseller
UNION ALL SELECT 'dim_product_v', count(*) FROM dim_product
UNION ALL SELECT 'dim_date_v', count(*) FROM dim_date
UNION ALL SELECT 'fact_sales_target_v', count(*) FROM fact_sales_target
UNION ALL SELECT 'fact_product_target_v', count(*) FROM fact_product_target
UNION ALL SELECT 'fact_sales_v', count(*) FROM fact_sales
