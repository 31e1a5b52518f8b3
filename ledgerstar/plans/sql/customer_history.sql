, versions AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY modified_date NULLS FIRST, created_date NULLS FIRST) AS n
  FROM (SELECT DISTINCT * FROM shopper)
), dated AS (
  SELECT *, CASE WHEN n = 1 THEN created_date ELSE modified_date END AS valid_from FROM versions
)
SELECT customer_id, CAST(n AS INTEGER) AS version, first_name, last_name, gender, email, address, city, state_province, country,
       postal_code, valid_from, lead(valid_from) OVER w AS valid_to, lead(n) OVER w IS NULL AS is_current
FROM dated WINDOW w AS (PARTITION BY customer_id ORDER BY n)
