SELECT customer_id, ref, pos, d.order_id, flight_no, product_id, qty,
       (qty::DECIMAL(38, 4) * unit_sales_price)::DECIMAL(28, 4) AS value,
       if(is_new, 'new', 'no_id') AS reason
FROM {order_line_diff} d JOIN {order_actions} USING (customer_id, ref)
WHERE line_id IS NULL AND action IN ('patch', 'blocked')
