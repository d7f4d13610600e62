WITH lists AS (
    SELECT page_no, item_pos, 0 AS line_pos, 'resource' AS kind, customer_id, order_id,
           item -> '$.calendar_event_resources[*]' AS entries
    FROM {listed_orders}
    WHERE source = 'order_pages'
    UNION ALL
    SELECT page_no, item_pos, line_pos, 'item', customer_id, order_id,
           list_concat(json_extract(line, '$.calendar_event_resource_items[*]'),
                       json_extract(line, '$.calender_event_resource_items[*]'))
    FROM {listed_lines}
    WHERE source = 'order_pages'
), entries AS (
    SELECT * EXCLUDE (entries), generate_subscripts(entries, 1)::INT AS entry_pos,
           unnest(entries) AS entry
    FROM lists
), timed AS (
    SELECT *,
           [try_cast(regexp_extract(text, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d)Z$', 1)
                     AS TIMESTAMP)
            FOR text IN json_extract_string(entry, ['start_datetime', 'end_datetime'])] AS times
    FROM entries
)
SELECT page_no, item_pos, line_pos, entry_pos, kind, customer_id, order_id,
       (entry ->> if(kind = 'item', 'calendar_event_resource_id', 'id'))::BIGINT AS resource_id,
       entry ->> 'title' AS title, times[1] AS starts_at, times[2] AS ends_at,
       if(kind = 'resource', (entry ->> 'guests')::INT, NULL) AS guests,
       if(kind = 'item', coalesce((entry ->> 'hide')::BOOLEAN, false), NULL) AS hide
FROM timed
