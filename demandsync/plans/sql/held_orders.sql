SELECT customer_id, service_date, ref, line_count, total_qty,
       if(ref_collision, 'ref_collision', 'bad_delivery_date') AS reason,
       if(ref_collision, NULL, order_id) AS order_id
FROM {day_actions}
WHERE NOT is_strict AND (ref_collision OR action = 'blocked')
