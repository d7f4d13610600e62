SELECT c.response_id, c.customer_id, c.ref, c.received_at, r.order_id,
       (epoch_us(r.fetched_at) - epoch_us(c.received_at)) // 1000000 AS delay_seconds,
       CASE WHEN r.page_no IS NULL THEN 'missing' WHEN r.resource_id IS NULL THEN 'no_resource'
            ELSE 'linkable' END AS state
FROM {write_calls} c
LEFT JOIN {listed_orders} r
    ON r.source = 'readback_pages' AND r.customer_id = c.customer_id AND r.ref = c.ref
    AND r.fetched_at BETWEEN c.received_at AND c.received_at + INTERVAL 15 MINUTE
WHERE c.method = 'POST' AND c.ok
QUALIFY row_number() OVER (PARTITION BY c.response_id ORDER BY r.page_no, r.item_pos) = 1
