SELECT customer_id, ref, list(o.order_id ORDER BY o.order_id) AS order_ids,
       count(*) FILTER (NOT o.deleted) AS live_orders,
       bool_or(NOT o.deleted AND found.deleted) AS live_hidden
FROM {existing_orders} o JOIN {first_orders} found USING (customer_id, ref)
WHERE o.is_latest AND NOT found.is_strict
GROUP BY customer_id, ref
HAVING count(*) > 1
