, d AS (
  SELECT store_key, date_key, day_name, day_number_in_week,
         CAST(sum(sale_amount) AS DECIMAL(28,2)) AS day_amount
  FROM sales WHERE store_key > -1 AND date_key IS NOT NULL
  GROUP BY store_key, date_key, day_name, day_number_in_week
), st AS (
  SELECT store_key, day_number_in_week, avg(CAST(day_amount AS DOUBLE)) AS mean_amount,
         stddev_pop(CAST(day_amount AS DOUBLE)) AS sd
  FROM d GROUP BY store_key, day_number_in_week
)
SELECT d.store_key, d.date_key, d.day_name, d.day_amount, st.mean_amount,
       (CAST(d.day_amount AS DOUBLE) - st.mean_amount) / st.sd AS z_score
FROM d JOIN st USING (store_key, day_number_in_week)
WHERE st.sd > 0 AND abs(CAST(d.day_amount AS DOUBLE) - st.mean_amount) > 3 * st.sd
