, sold AS (
  SELECT d.product_id, CAST(CASE year(h.date) WHEN 13 THEN 2013 WHEN 14 THEN 2014 END AS BIGINT)
           AS year, CAST(count(*) AS BIGINT) AS line_count
  FROM hdr h JOIN dtl d ON d.sales_header_id = h.sales_header_id
  WHERE d.product_id IS NOT NULL AND year(h.date) IN (13, 14)
  GROUP BY 1, 2
), tgt AS (
  SELECT product_id, year, CAST(sum(target_sales_qty) AS BIGINT) AS target_qty
  FROM product_target GROUP BY product_id, year
)
SELECT COALESCE(s.product_id, t.product_id) AS product_id, COALESCE(s.year, t.year) AS year,
       CASE WHEN t.target_qty IS NULL THEN 'no_target' ELSE 'no_sales' END AS gap,
       CAST(COALESCE(s.line_count, 0) AS BIGINT) AS line_count, t.target_qty
FROM sold s FULL JOIN tgt t ON s.product_id = t.product_id AND s.year = t.year
WHERE s.line_count IS NULL OR t.target_qty IS NULL
