, b AS (
  SELECT store_key, year, month, sales_header_id, sum(sale_amount) AS amount,
         count(*) AS lines, sum(sale_qty) AS units
  FROM sales WHERE store_key > -1 AND date_key IS NOT NULL
  GROUP BY store_key, year, month, sales_header_id
)
SELECT store_key, year, month, CAST(count(*) AS BIGINT) AS sale_count,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_basket_amount,
       CAST(sum(lines) AS DOUBLE) / count(*) AS avg_lines,
       CAST(sum(units) AS DOUBLE) / count(*) AS avg_units
FROM b GROUP BY store_key, year, month
