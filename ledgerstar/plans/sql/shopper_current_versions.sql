SELECT customer_id, first_name, last_name, gender, email, address, city, state_province, country,
       postal_code, modified_date
FROM shopper_cur
