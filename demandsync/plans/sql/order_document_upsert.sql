SELECT customer_id, ref,
       CASE r.method WHEN 'POST' THEN 'inserted' WHEN 'PATCH' THEN 'replaced' ELSE 'kept' END
           AS origin,
       o.order_id, coalesce(json_array_length(r.body, '$.lines'), o.line_count)::INT AS line_count,
       r.body AS sent_body
FROM (FROM {first_orders} WHERE NOT is_strict AND NOT deleted) o
FULL JOIN {sync_orders} r USING (customer_id, ref)
