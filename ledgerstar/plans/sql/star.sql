-- Star schema over the raw extracts, as DuckDB common table expressions.
-- Each report's reference SQL is appended to these definitions.
hdr AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_header_id
      ORDER BY modified_date DESC NULLS LAST, created_date DESC NULLS LAST,
               date DESC NULLS LAST, channel_id DESC NULLS LAST, store_id DESC NULLS LAST,
               customer_id DESC NULLS LAST, reseller_id DESC NULLS LAST) AS _rn
    FROM sales_header) WHERE _rn = 1
),
dtl AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sales_detail_id
      ORDER BY modified_date DESC NULLS LAST, created_date DESC NULLS LAST,
               sales_header_id DESC NULLS LAST, product_id DESC NULLS LAST,
               sales_quantity DESC NULLS LAST, sales_amount DESC NULLS LAST) AS _rn
    FROM sales_detail) WHERE _rn = 1
),
shopper_cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
      ORDER BY modified_date DESC NULLS LAST, created_date DESC NULLS LAST,
               first_name DESC NULLS LAST, last_name DESC NULLS LAST, gender DESC NULLS LAST,
               email DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST) AS _rn
    FROM shopper) WHERE _rn = 1
),
store_cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id
      ORDER BY modified_date DESC NULLS LAST, created_date DESC NULLS LAST) AS _rn
    FROM store) WHERE _rn = 1
),
reseller_cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reseller_id
      ORDER BY modified_date DESC NULLS LAST, created_date DESC NULLS LAST) AS _rn
    FROM reseller) WHERE _rn = 1
),
dim_channel AS (
  SELECT CAST(row_number() OVER (ORDER BY c.channel_id, c.channel_category_id, c.channel,
                                 cc.channel_category) AS BIGINT) AS channel_key,
         c.channel_id, c.channel_category_id, c.channel AS channel_name, cc.channel_category
  FROM channel c JOIN channel_category cc ON c.channel_category_id = cc.channel_category_id
  WHERE c.channel_id IS NOT NULL AND c.channel IS NOT NULL AND cc.channel_category IS NOT NULL
  UNION ALL SELECT -1, -1, -1, 'Unknown', 'Unknown'
),
loc_src AS (
  SELECT address, city, postal_code, state_province, country FROM store_cur
  UNION ALL SELECT address, city, postal_code, state_province, country FROM shopper_cur
  UNION ALL SELECT address, city, postal_code, state_province, country FROM reseller_cur
),
dim_location AS (
  SELECT CAST(row_number() OVER (ORDER BY address, city, postal_code, state_province, country)
              AS BIGINT) AS location_key, *
  FROM (SELECT DISTINCT * FROM loc_src
        WHERE address IS NOT NULL AND city IS NOT NULL AND postal_code IS NOT NULL
          AND state_province IS NOT NULL AND country IS NOT NULL)
  UNION ALL SELECT -1, 'Unknown', 'Unknown', -1, 'Unknown', 'Unknown'
),
dim_store AS (
  SELECT CAST(row_number() OVER (ORDER BY s.store_id, l.location_key, s.store_number,
                                 s.store_manager) AS BIGINT) AS store_key,
         l.location_key, s.store_id, 'Store Number ' || CAST(s.store_number AS VARCHAR) AS store_name,
         s.store_number, s.store_manager
  FROM store s JOIN dim_location l ON l.location_key > 0 AND l.address = s.address
  WHERE s.store_id IS NOT NULL AND s.store_number IS NOT NULL AND s.store_manager IS NOT NULL
  UNION ALL SELECT -1, -1, -1, 'Unknown', -1, 'Unknown'
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY c.customer_id, l.location_key) AS BIGINT) AS customer_key,
         l.location_key, c.customer_id, c.first_name || ' ' || c.last_name AS full_name,
         c.first_name, c.last_name, c.gender
  FROM shopper_cur c JOIN dim_location l ON l.location_key > 0 AND l.address = c.address
  WHERE c.customer_id IS NOT NULL AND c.first_name IS NOT NULL AND c.last_name IS NOT NULL
    AND c.gender IS NOT NULL
  UNION ALL SELECT -1, -1, 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown'
),
dim_reseller AS (
  SELECT CAST(row_number() OVER (ORDER BY r.reseller_id, l.location_key) AS BIGINT) AS reseller_key,
         l.location_key, r.reseller_id, r.reseller_name, r.contact AS contact_name, r.phone, r.email
  FROM reseller r JOIN dim_location l ON l.location_key > 0 AND l.address = r.address
  WHERE r.reseller_id IS NOT NULL AND r.reseller_name IS NOT NULL AND r.contact IS NOT NULL
    AND r.phone IS NOT NULL AND r.email IS NOT NULL
  UNION ALL SELECT -1, -1, 'Unknown', 'Unknown', 'Unknown', 'Unknown', 'Unknown'
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY p.product_id, p.product_type_id) AS BIGINT) AS product_key,
         p.product_id, p.product_type_id, pc.product_category_id, p.product AS product_name,
         pt.product_type, pc.product_category, p.price AS retail_price, p.wholesale_price,
         p.cost, CAST(p.price - p.cost AS DECIMAL(18,2)) AS retail_profit,
         CAST(p.cost AS DECIMAL(18,2)) AS wholesale_unit_profit,
         CAST(p.price - p.cost AS DOUBLE) / CAST(p.price AS DOUBLE) AS margin
  FROM product p
  JOIN product_type pt ON pt.product_type_id = p.product_type_id
  JOIN product_category pc ON pc.product_category_id = pt.product_category_id
  WHERE p.product_id IS NOT NULL AND p.product IS NOT NULL AND pt.product_type IS NOT NULL
    AND pc.product_category IS NOT NULL AND p.price IS NOT NULL AND p.price <> 0
    AND p.cost IS NOT NULL AND p.wholesale_price IS NOT NULL
  UNION ALL SELECT -1, -1, -1, -1, 'Unknown', 'Unknown', 'Unknown', -1, -1, -1, -1, -1, -1
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date,
         CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(day(d) AS INTEGER) AS day, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(year(d) * 10 + quarter(d) AS INTEGER) AS year_quarter,
         dayname(d) AS day_name, CAST(isodow(d) AS INTEGER) AS day_number_in_week
  FROM (SELECT CAST(range AS DATE) AS d
        FROM range(DATE '2013-01-01', DATE '2015-01-01', INTERVAL 1 DAY))
),
fact_rows AS (
  SELECT COALESCE(p.product_key, -1) AS product_key, COALESCE(s.store_key, -1) AS store_key,
         COALESCE(r.reseller_key, -1) AS reseller_key, COALESCE(cu.customer_key, -1) AS customer_key,
         ch.channel_key, dd.date_key,
         COALESCE(r.location_key, s.location_key, -1) AS location_key,
         h.sales_header_id, d.sales_detail_id,
         CAST(COALESCE(d.sales_amount, -1) AS DECIMAL(18,2)) AS sale_amount,
         CAST(COALESCE(d.sales_quantity, -1) AS BIGINT) AS sale_qty,
         CASE WHEN COALESCE(d.sales_quantity, -1) = 0 THEN NULL
              ELSE CAST(COALESCE(d.sales_amount, -1) AS DOUBLE) / COALESCE(d.sales_quantity, -1)
         END AS sale_unit_price,
         CAST(COALESCE(d.sales_amount, -1) AS DECIMAL(18,2)) AS sale_extended_cost,
         CAST(CASE WHEN d.sales_amount = p.retail_price * d.sales_quantity
                   THEN d.sales_quantity * p.retail_profit
                   ELSE d.sales_quantity * p.wholesale_unit_profit END AS DECIMAL(18,2))
           AS sale_total_profit,
         d.product_id, d.sales_quantity, d.sales_amount
  FROM hdr h
  LEFT JOIN dtl d ON d.sales_header_id = h.sales_header_id
  LEFT JOIN (SELECT * FROM dim_product WHERE product_key > 0) p ON p.product_id = d.product_id
  LEFT JOIN (SELECT * FROM dim_customer WHERE customer_key > 0) cu ON cu.customer_id = h.customer_id
  LEFT JOIN (SELECT * FROM dim_channel WHERE channel_key > 0) ch ON ch.channel_id = h.channel_id
  LEFT JOIN (SELECT * FROM dim_reseller WHERE reseller_key > 0) r ON r.reseller_id = h.reseller_id
  LEFT JOIN (SELECT * FROM dim_store WHERE store_key > 0) s ON s.store_id = h.store_id
  LEFT JOIN dim_date dd
    ON dd.year = CASE year(h.date) WHEN 13 THEN 2013 WHEN 14 THEN 2014 END
   AND dd.month = month(h.date) AND dd.day = day(h.date)
),
fact_sales AS (
  SELECT product_key, store_key, reseller_key, customer_key, channel_key, date_key, location_key,
         sales_header_id, sales_detail_id, sale_amount, sale_qty, sale_unit_price,
         sale_extended_cost, sale_total_profit
  FROM fact_rows
  WHERE sales_detail_id IS NOT NULL AND sale_unit_price IS NOT NULL
    AND sale_total_profit IS NOT NULL AND sales_header_id IS NOT NULL
),
fact_sales_rejects AS (
  SELECT sales_header_id, sales_detail_id, product_id, sales_quantity, sales_amount,
         concat_ws(',', CASE WHEN sale_total_profit IS NULL THEN 'sale_total_profit' END,
                        CASE WHEN sale_unit_price IS NULL THEN 'sale_unit_price' END,
                        CASE WHEN sales_detail_id IS NULL THEN 'sales_detail_id' END) AS reason
  FROM fact_rows
  WHERE sales_detail_id IS NULL OR sale_unit_price IS NULL OR sale_total_profit IS NULL
     OR sales_header_id IS NULL
),
fact_sales_target AS (
  SELECT t.store_key, t.reseller_key, t.channel_key, dd.date_key, t.sales_target_amount
  FROM (
    SELECT COALESCE(s.store_key, -1) AS store_key, COALESCE(r.reseller_key, -1) AS reseller_key,
           c.channel_key, st.year,
           CAST(round(st.target_sales_amount / 365.0) AS BIGINT) AS sales_target_amount
    FROM sales_target st
    LEFT JOIN (SELECT * FROM dim_channel WHERE channel_key > 0) c
      ON replace(c.channel_name, '-', '') = st.channel_name
    LEFT JOIN (SELECT * FROM dim_store WHERE store_key > 0) s ON s.store_name = st.target_name
    LEFT JOIN (SELECT * FROM dim_reseller WHERE reseller_key > 0) r ON r.reseller_name = st.target_name
  ) t LEFT JOIN dim_date dd ON dd.year = t.year
),
fact_product_target AS (
  SELECT t.product_key, dd.date_key, t.product_target_qty
  FROM (
    SELECT p.product_key, pt.year,
           CAST(round(pt.target_sales_qty / 365.0) AS BIGINT) AS product_target_qty
    FROM product_target pt
    LEFT JOIN (SELECT * FROM dim_product WHERE product_key > 0) p ON p.product_id = pt.product_id
  ) t LEFT JOIN dim_date dd ON dd.year = t.year
),
sales AS (
  SELECT f.*, dd.date, dd.year, dd.month, dd.day, dd.quarter, dd.year_quarter, dd.day_name,
         dd.day_number_in_week, s.store_name, s.store_number, s.location_key AS store_location_key,
         c.channel_name, p.product_id AS product_source_id, p.product_name, p.product_type,
         p.product_category
  FROM fact_sales f
  LEFT JOIN dim_date dd ON dd.date_key = f.date_key
  LEFT JOIN dim_store s ON s.store_key = f.store_key
  LEFT JOIN dim_channel c ON c.channel_key = f.channel_key
  LEFT JOIN dim_product p ON p.product_key = f.product_key
)
