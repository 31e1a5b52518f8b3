, m AS (
  SELECT store_key, CAST(date_trunc('month', date) AS DATE) AS mo,
         CAST(sum(sale_amount) AS DOUBLE) AS y
  FROM sales WHERE store_key > -1 AND date_key IS NOT NULL GROUP BY 1, 2
), span AS (SELECT store_key, min(mo) AS a, max(mo) AS b FROM m GROUP BY 1),
pts AS (
  SELECT s.store_key, CAST(date_diff('month', s.a, CAST(g.mo AS DATE)) AS DOUBLE) AS x,
         COALESCE(m.y, 0.0) AS y
  FROM span s, LATERAL (SELECT unnest(generate_series(s.a, s.b, INTERVAL 1 MONTH)) AS mo) g
  LEFT JOIN m ON m.store_key = s.store_key AND m.mo = CAST(g.mo AS DATE)
), f AS (
  SELECT store_key, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
         regr_r2(y, x) AS r2, avg(y) AS my, var_pop(y) AS vy
  FROM pts GROUP BY store_key
)
SELECT store_key, CAST(n AS INTEGER) AS months,
       CASE WHEN n <= 1 THEN 0.0 ELSE slope END AS slope,
       CASE WHEN n <= 1 THEN my ELSE intercept END AS intercept,
       CASE WHEN n <= 1 OR vy = 0 THEN NULL ELSE r2 END AS r2
FROM f
