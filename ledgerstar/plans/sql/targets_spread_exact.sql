, t AS (
  SELECT product_id, target_sales_qty AS q,
         make_date(CAST(year AS INTEGER), 1, 1) AS first_day,
         date_diff('day', make_date(CAST(year AS INTEGER), 1, 1),
                   make_date(CAST(year AS INTEGER) + 1, 1, 1)) AS n
  FROM product_target WHERE year IS NOT NULL AND target_sales_qty IS NOT NULL
), days AS (
  SELECT product_id, q, n, first_day, unnest(range(0, n)) AS i FROM t
)
SELECT product_id, CAST(first_day + CAST(i AS INTEGER) AS DATE) AS date,
       CAST(q // n + CASE WHEN i < q % n THEN 1 ELSE 0 END AS BIGINT) AS target_qty
FROM days
