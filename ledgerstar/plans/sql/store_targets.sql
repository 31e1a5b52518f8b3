SELECT year, channel_name, target_name, target_sales_amount FROM sales_target
WHERE target_name IN ('Store Number 5', 'Store Number 8')
