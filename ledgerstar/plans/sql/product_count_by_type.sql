SELECT CAST(count(p.product) AS BIGINT) AS num, pt.product_type, pc.product_category
FROM product p
JOIN product_type pt ON pt.product_type_id = p.product_type_id
JOIN product_category pc ON pc.product_category_id = pt.product_category_id
GROUP BY pc.product_category, pt.product_type
