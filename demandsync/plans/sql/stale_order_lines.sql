SELECT o.customer_id, o.ref, e.line_pos, e.order_id, e.line_id, e.product_id, e.line_text, e.qty,
       if(w.state IS NULL, 'no_order_wanted', 'line_not_wanted') AS reason
FROM {first_orders} o
JOIN {existing_lines} e USING (page_no, item_pos)
LEFT JOIN {existing_order_lookup} w ON w.customer_id = o.customer_id AND w.ref = o.ref
WHERE NOT o.is_strict AND NOT o.deleted AND regexp_full_match(o.ref, 'MealOrder_\d{8}')
  AND NOT EXISTS (
      FROM {order_line_diff} d
      WHERE d.customer_id = o.customer_id AND d.ref = o.ref AND d.line_pos = e.line_pos
  )
