-- The patches of the plain pass, of the strict pass and of the linking that follows a create.
WITH patched AS (
    SELECT if(is_strict, 'strict', 'plain') AS pass, customer_id, ref, order_id, flights,
           delivery_date::VARCHAR AS day, coalesce(resource_id, 0) AS resource
    FROM {day_actions}
    WHERE action = 'patch' AND NOT ref_collision
    UNION ALL
    SELECT 'link', customer_id, ref, order_id, flights, order_date::VARCHAR, resource_id
    FROM {day_readbacks}
    WHERE resource_id IS NOT NULL AND NOT ref_collision
), sent AS (
    SELECT if(is_strict, 'strict', 'plain') AS pass, customer_id, ref, pos, line_id, product_id,
           line_text, calendar_text, qty, unit_sales_price, unit_cost_price, discount_per
    FROM {day_diffs}
    WHERE (is_strict OR line_id IS NOT NULL) AND NOT ref_collision
    UNION ALL
    SELECT 'link', customer_id, ref, pos, c.line_id, w.product_id, w.line_text, w.calendar_text,
           w.qty, w.unit_sales_price, w.unit_cost_price, NULL
    FROM {created_line_ids} c
    JOIN {order_actions} USING (customer_id, ref)
    JOIN {order_lines} w USING (customer_id, service_date, pos)
    WHERE c.line_id IS NOT NULL
), nested AS (
    -- Lines are written as text, since the JSON functions would drop a discount's trailing zeros.
    SELECT patched.*,
           string_agg(
               '{"id":' || coalesce(line_id::VARCHAR, 'null') || ',"product_id":' || product_id
               || ',"line_text":' || to_json(line_text) || ',"qty":"' || round(qty, 2)
               || '","unit_sales_price":"' || round(unit_sales_price, 2)
               || '","unit_cost_price":"' || round(unit_cost_price, 2)
               || '","discount_per":' || coalesce(discount_per::VARCHAR, 'null')
               || ',"calender_event_resource_items":' || json_array(json_object(
                   'title', calendar_text, 'start_datetime', day || 'T08:00:00Z',
                   'end_datetime', day || 'T20:00:00Z', 'calendar_event_resource_id', resource,
                   'hide', false
               )) || '}',
               ',' ORDER BY pos
           ) AS lines
    FROM patched LEFT JOIN sent USING (pass, customer_id, ref)
    GROUP BY ALL
)
SELECT pass, customer_id, ref, order_id,
       '{"lead_customer_id":' || customer_id || ',"ref":' || to_json(ref)
       || ',"title":"Flight Meals for ' || day || '","date":"' || day
       || '","delivery_date":"' || day
       || '","language":"fo","currency_code":"DKK","lines":[' || coalesce(lines, '')
       || '],"calendar_event_resources":' || json_array(json_object(
           'id', resource, 'title', 'Flight Meals for ' || day || ' - Flights: ' || flights,
           'guests', 1, 'start_datetime', day || 'T07:00:00Z', 'end_datetime', day || 'T21:00:00Z',
           'calendar_id', 5, 'calendar_resource_id', 55, 'calendar_category_id', 21
       )) || '}' AS body
FROM nested
