WITH amounts AS (
    SELECT o.customer_id, coalesce(strftime(delivery_date, '%Y-%m'), 'unknown') AS month,
           o.order_id, line_pos,
           round(qty::DECIMAL(38, 4) * unit_sales_price, 2) AS line_gross,
           round(line_gross * coalesce(discount_per, 0) * 0.01, 2) AS line_discount,
           round(qty::DECIMAL(38, 4) * coalesce(unit_cost_price, 0), 2) AS line_cost
    FROM {live_orders} o LEFT JOIN {existing_lines} USING (page_no, item_pos)
    WHERE regexp_full_match(ref, 'MealOrder_\d{8}')
)
SELECT customer_id, month, count(DISTINCT order_id) AS order_count, count(line_pos) AS line_count,
       count(line_pos) FILTER (line_gross IS NULL) AS unpriced_lines,
       coalesce(sum(line_gross), 0)::DECIMAL(28, 2) AS gross,
       coalesce(sum(line_discount), 0)::DECIMAL(28, 2) AS discount,
       (gross - discount)::DECIMAL(28, 2) AS net,
       coalesce(sum(line_cost) FILTER (line_gross IS NOT NULL), 0)::DECIMAL(28, 2) AS cost
FROM amounts
GROUP BY customer_id, month
