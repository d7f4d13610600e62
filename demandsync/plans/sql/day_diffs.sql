SELECT o.is_strict, o.ref_collision, w.service_date, w.customer_id, o.ref, w.pos, o.order_id,
       w.flight_no, w.product_id, w.line_text, w.calendar_text, w.qty, e.line_pos, e.line_id,
       e.qty AS existing_qty,
       coalesce(e.unit_sales_price, w.unit_sales_price) AS unit_sales_price,
       coalesce(e.unit_cost_price, w.unit_cost_price) AS unit_cost_price,
       e.discount_per,
       if(e.line_pos IS NOT NULL AND w.requires_calendar_event, o.resource_id, NULL) AS resource_id,
       e.line_pos IS NULL AS is_new,
       coalesce(e.qty <> w.qty, false) AS qty_changed,
       e.line_pos IS NOT NULL AND w.requires_calendar_event AND o.resource_id IS NULL
           AS needs_resource
FROM {order_lines} w
JOIN {day_lookups} o USING (customer_id, service_date)
LEFT JOIN {existing_lines} e
    ON e.page_no = o.page_no AND e.item_pos = o.item_pos AND e.product_id = w.product_id
    AND starts_with(lower(e.line_text), lower(w.flight_no) || if(o.is_strict, ' - ', ''))
WHERE o.state = 'live'
QUALIFY row_number() OVER (
    PARTITION BY o.is_strict, w.customer_id, w.service_date, w.pos ORDER BY e.line_pos
) = 1
