, b AS (SELECT DISTINCT sales_header_id, product_source_id AS product_id FROM sales
        WHERE product_key > -1 AND product_source_id IS NOT NULL),
n AS (SELECT count(DISTINCT sales_header_id) AS n FROM b),
ic AS (SELECT product_id, count(*) AS baskets FROM b GROUP BY product_id),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS support
  FROM b x JOIN b y ON x.sales_header_id = y.sales_header_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING count(*) >= 5
)
SELECT p.product_a, p.product_b, CAST(p.support AS BIGINT) AS support,
       CAST(p.support AS DOUBLE) / a.baskets AS confidence_ab,
       CAST(p.support AS DOUBLE) / b2.baskets AS confidence_ba,
       CAST(p.support AS DOUBLE) * (SELECT n FROM n) / (CAST(a.baskets AS DOUBLE) * b2.baskets) AS lift
FROM pairs p JOIN ic a ON a.product_id = p.product_a JOIN ic b2 ON b2.product_id = p.product_b
