, p AS (SELECT product_key, product_type FROM dim_product
        WHERE product_key > 0 AND product_type IN ('Men''s Casual', 'Women''s Casual')),
actual AS (
  SELECT p.product_type, dd.year, CAST(sum(f.sale_qty) AS BIGINT) AS actual_qty
  FROM fact_sales f JOIN p ON p.product_key = f.product_key
  LEFT JOIN dim_date dd ON dd.date_key = f.date_key
  GROUP BY p.product_type, dd.year
),
target AS (
  SELECT p.product_type, dd.year, CAST(sum(t.product_target_qty) AS BIGINT) AS target_qty
  FROM fact_product_target t JOIN p ON p.product_key = t.product_key
  LEFT JOIN dim_date dd ON dd.date_key = t.date_key
  GROUP BY p.product_type, dd.year
),
rows_ AS (
  SELECT a.product_type, a.year, a.actual_qty, t.target_qty
  FROM actual a LEFT JOIN target t ON t.product_type = a.product_type AND t.year = a.year
)
SELECT product_type, year, actual_qty, target_qty FROM rows_
UNION
SELECT 'Total', year, CAST(sum(actual_qty) AS BIGINT), CAST(sum(target_qty) AS BIGINT)
FROM rows_ GROUP BY year
