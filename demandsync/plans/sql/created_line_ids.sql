SELECT customer_id, r.ref, w.pos, r.order_id, w.product_id, w.line_text,
       (SELECT last((l.line ->> 'id')::BIGINT ORDER BY l.line_pos)
        FROM {listed_lines} l
        WHERE l.source = 'readback_pages' AND l.page_no = r.page_no AND l.item_pos = r.item_pos
          AND (l.line ->> 'product_id')::BIGINT = w.product_id
          AND (l.line ->> 'line_text') = w.line_text) AS line_id,
       if(w.requires_calendar_event, r.resource_id, NULL) AS resource_id
FROM {day_readbacks} r JOIN {order_lines} w USING (customer_id, service_date)
WHERE r.order_id IS NOT NULL AND NOT r.ref_collision
