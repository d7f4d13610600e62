SELECT source, page_no, item_pos, generate_subscripts(lines, 1)::INT AS line_pos, customer_id,
       order_id, unnest(lines) AS line
FROM (SELECT * EXCLUDE (item), item -> '$.lines[*]' AS lines FROM {listed_orders})
