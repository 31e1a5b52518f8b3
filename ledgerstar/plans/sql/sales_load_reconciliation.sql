, copies AS (
  SELECT *, row_number() OVER (PARTITION BY sales_detail_id ORDER BY modified_date DESC NULLS LAST, created_date DESC NULLS LAST) AS n
  FROM sales_detail
), outcomes AS (
  SELECT c.created_by, COALESCE(c.sales_amount, 0) AS amount,
         CASE WHEN c.n > 1 THEN 'repeated' WHEN h.sales_header_id IS NULL THEN 'no_header'
              WHEN r.n IS NOT NULL THEN 'rejected' ELSE 'loaded' END AS outcome,
         CASE WHEN c.n > 1 OR h.sales_header_id IS NULL THEN 0 ELSE COALESCE(r.n, f.n, 0) END AS rows
  FROM copies c LEFT JOIN hdr h USING (sales_header_id)
  LEFT JOIN (SELECT sales_detail_id, COUNT(*) AS n FROM fact_sales GROUP BY 1) f USING (sales_detail_id)
  LEFT JOIN (SELECT sales_detail_id, COUNT(*) AS n FROM fact_sales_rejects GROUP BY 1) r USING (sales_detail_id)
)
SELECT created_by, outcome, COUNT(*) AS line_count, CAST(SUM(amount) AS DECIMAL(28,2)) AS amount,
       CAST(SUM(rows) AS BIGINT) AS warehouse_rows
FROM outcomes GROUP BY ALL
