SELECT customer_id, service_date, ref, order_id, needs_calendar_event,
       if(page_no IS NULL, 'no_readback', 'no_resource') AS reason
FROM {day_readbacks}
WHERE resource_id IS NULL AND NOT ref_collision
