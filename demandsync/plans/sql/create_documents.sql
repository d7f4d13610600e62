WITH nested AS (
    SELECT is_strict, customer_id, ref, order_date::VARCHAR AS day, needs_calendar_event,
           list(json_object(
               'pos', pos, 'product_id', product_id, 'line_text', line_text,
               'qty', round(qty, 2)::VARCHAR,
               'unit_sales_price', round(unit_sales_price, 2)::VARCHAR,
               'unit_cost_price', round(unit_cost_price, 2)::VARCHAR,
               'discount_per', NULL, 'calendar_event_resource_items', json_array()
           ) ORDER BY pos) AS lines
    FROM {day_actions} JOIN {order_lines} USING (customer_id, service_date)
    WHERE action = 'create' AND NOT ref_collision
    GROUP BY ALL
)
SELECT is_strict, customer_id, ref,
       json_object(
           'lead_customer_id', customer_id, 'ref', ref, 'title', 'Meal Order for ' || day,
           'date', day, 'delivery_date', day, 'language', 'fo', 'lines', lines,
           'calendar_event_resources', if(needs_calendar_event, json_array(json_object(
               'title', 'Flight Meals for ' || day, 'guests', 5,
               'start_datetime', day || 'T07:00:00Z', 'end_datetime', day || 'T21:00:00Z',
               'calendar_id', 5, 'calendar_resource_id', 55, 'calendar_category_id', 21
           )), json_array())
       )::VARCHAR AS body
FROM nested
