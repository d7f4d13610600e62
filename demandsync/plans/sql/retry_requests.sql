SELECT r.*, f.failures, f.first_failed_at, f.last_failed_at, f.last_method, f.last_status,
       r.method = 'POST' AND EXISTS (
           FROM {write_calls} c
           WHERE c.customer_id = r.customer_id AND c.ref = r.ref AND c.method = 'POST'
             AND (c.ok OR c.status IS NULL OR c.status >= 500)
       ) AS may_duplicate
FROM {sync_orders} r
JOIN {unresolved_write_failures} f ON f.customer_id = r.customer_id AND f.ref = r.ref
