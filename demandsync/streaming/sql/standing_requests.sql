SELECT customer_id, service_date, action AS kind, ref, r.method, a.order_id, r.body
FROM {order_actions} a LEFT JOIN {sync_orders} r USING (customer_id, ref)
WHERE action <> 'noop'
UNION ALL
SELECT customer_id, service_date, 'link', ref, l.method, l.order_id, l.body
FROM {order_actions} JOIN {link_created_orders} l USING (customer_id, ref)
UNION ALL
SELECT customer_id, service_date, 'ref_collision', ref, NULL, NULL, NULL
FROM {order_headers}
WHERE ref_collision
