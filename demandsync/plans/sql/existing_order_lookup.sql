SELECT customer_id, ref, service_date, state, order_id, page_no, item_pos, delivery_date,
       resource_id
FROM {day_lookups}
WHERE NOT is_strict AND NOT ref_collision
