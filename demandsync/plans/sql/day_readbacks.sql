-- Every day's create with the first order that was read back under its ref.
SELECT a.customer_id, a.service_date, a.ref, a.ref_collision, a.order_date, a.flights,
       a.needs_calendar_event, r.page_no, r.item_pos, r.order_id, r.resource_id
FROM {day_actions} a
LEFT JOIN {listed_orders} r
    ON r.source = 'readback_pages' AND r.customer_id = a.customer_id AND r.ref = a.ref
WHERE a.action = 'create' AND NOT a.is_strict
QUALIFY row_number() OVER (
    PARTITION BY a.customer_id, a.service_date ORDER BY r.page_no, r.item_pos
) = 1
