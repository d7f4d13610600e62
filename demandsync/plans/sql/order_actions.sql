SELECT customer_id, ref, service_date, order_date, action, order_id, new_lines, changed_lines,
       resource_lines
FROM {day_actions}
WHERE NOT is_strict AND NOT ref_collision
