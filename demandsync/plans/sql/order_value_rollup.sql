SELECT CASE grouping(customer_id, month, product_id)
            WHEN 0 THEN 'product' WHEN 1 THEN 'month' WHEN 3 THEN 'customer'
            ELSE 'all' END AS level,
       customer_id, month, product_id, count(*) AS line_count, sum(qty)::BIGINT AS meals,
       sum(qty::DECIMAL(38, 4) * unit_sales_price)::DECIMAL(28, 4) AS list_value,
       sum(if(unit_sales_price = 0, qty, 0))::BIGINT AS free_meals
FROM (SELECT *, strftime(service_date, '%Y-%m') AS month FROM {order_lines})
GROUP BY ROLLUP (customer_id, month, product_id)
HAVING count(*) > 0
