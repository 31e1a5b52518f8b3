-- Foreign-key values of the extracts that point to no parent row.
SELECT 'sales_detail.sales_header_id' AS child, 'sales_header.sales_header_id' AS parent, CAST(v AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT sales_header_id AS v FROM sales_detail WHERE sales_header_id IS NOT NULL) x
WHERE NOT EXISTS (SELECT 1 FROM sales_header WHERE sales_header.sales_header_id = x.v) GROUP BY v
UNION ALL
SELECT 'sales_detail.product_id' AS child, 'product.product_id' AS parent, CAST(v AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT product_id AS v FROM sales_detail WHERE product_id IS NOT NULL) x
WHERE NOT EXISTS (SELECT 1 FROM product WHERE product.product_id = x.v) GROUP BY v
UNION ALL
SELECT 'sales_header.store_id' AS child, 'store.store_id' AS parent, CAST(v AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT store_id AS v FROM sales_header WHERE store_id IS NOT NULL) x
WHERE NOT EXISTS (SELECT 1 FROM store WHERE store.store_id = x.v) GROUP BY v
UNION ALL
SELECT 'sales_header.channel_id' AS child, 'channel.channel_id' AS parent, CAST(v AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT channel_id AS v FROM sales_header WHERE channel_id IS NOT NULL) x
WHERE NOT EXISTS (SELECT 1 FROM channel WHERE channel.channel_id = x.v) GROUP BY v
UNION ALL
SELECT 'sales_header.customer_id' AS child, 'shopper.customer_id' AS parent, CAST(v AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT customer_id AS v FROM sales_header WHERE customer_id IS NOT NULL) x
WHERE NOT EXISTS (SELECT 1 FROM shopper WHERE shopper.customer_id = x.v) GROUP BY v
UNION ALL
SELECT 'sales_header.reseller_id' AS child, 'reseller.reseller_id' AS parent, CAST(v AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT reseller_id AS v FROM sales_header WHERE reseller_id IS NOT NULL) x
WHERE NOT EXISTS (SELECT 1 FROM reseller WHERE reseller.reseller_id = x.v) GROUP BY v
UNION ALL
SELECT 'product.product_type_id' AS child, 'product_type.product_type_id' AS parent, CAST(v AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT product_type_id AS v FROM product WHERE product_type_id IS NOT NULL) x
WHERE NOT EXISTS (SELECT 1 FROM product_type WHERE product_type.product_type_id = x.v) GROUP BY v
UNION ALL
SELECT 'product_type.product_category_id' AS child, 'product_category.product_category_id' AS parent, CAST(v AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT product_category_id AS v FROM product_type WHERE product_category_id IS NOT NULL) x
WHERE NOT EXISTS (SELECT 1 FROM product_category WHERE product_category.product_category_id = x.v) GROUP BY v
UNION ALL
SELECT 'channel.channel_category_id' AS child, 'channel_category.channel_category_id' AS parent, CAST(v AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT channel_category_id AS v FROM channel WHERE channel_category_id IS NOT NULL) x
WHERE NOT EXISTS (SELECT 1 FROM channel_category WHERE channel_category.channel_category_id = x.v) GROUP BY v
UNION ALL
SELECT 'product_target.product_id' AS child, 'product.product_id' AS parent, CAST(v AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT product_id AS v FROM product_target WHERE product_id IS NOT NULL) x
WHERE NOT EXISTS (SELECT 1 FROM product WHERE product.product_id = x.v) GROUP BY v
