WITH resources AS (
    FROM {existing_calendar_entries}
    WHERE kind = 'resource'
    QUALIFY row_number() OVER (PARTITION BY page_no, item_pos, resource_id ORDER BY entry_pos) = 1
), items AS (
    SELECT page_no, item_pos, i.line_pos, r.kind IS NULL AS unknown_resource,
           i.starts_at IS NULL OR i.ends_at IS NULL OR i.ends_at < i.starts_at AS bad_time,
           NOT bad_time AND (i.starts_at < r.starts_at OR i.ends_at > r.ends_at) AS outside_resource
    FROM {existing_calendar_entries} i LEFT JOIN resources r USING (page_no, item_pos, resource_id)
    WHERE i.kind = 'item'
), problems AS (
    SELECT page_no, item_pos, line_pos, problem, count(*) AS item_count
    FROM items UNPIVOT (found FOR problem IN (unknown_resource, bad_time, outside_resource))
    WHERE found
    GROUP BY ALL
    UNION ALL
    SELECT page_no, item_pos, line_pos, 'crew_unlinked', 0
    FROM {existing_lines} ANTI JOIN items USING (page_no, item_pos, line_pos)
    WHERE product_id = 207058
)
SELECT customer_id, order_id, line_pos, problem, ref, product_id, item_count
FROM {live_lines} JOIN problems USING (page_no, item_pos, line_pos)
