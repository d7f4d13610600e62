-- Every day's stored order under both sets of rules, as if no ref collided.
SELECT h.*,
       CASE WHEN o.page_no IS NULL THEN 'none' WHEN o.deleted THEN 'deleted'
            ELSE 'live' END AS state,
       o.order_id, o.page_no, o.item_pos, o.delivery_date, o.resource_id
FROM (FROM {order_headers}, (VALUES (false), (true)) AS rules (is_strict)) h
LEFT JOIN {first_orders} o USING (is_strict, customer_id, ref)
