-- The orders on the listing pages and on the read-back pages.
SELECT source, fetched_at, item, page_no, item_pos, customer_id,
       (item ->> 'id')::BIGINT AS order_id, item ->> 'ref' AS ref,
       coalesce((item ->> 'deleted')::BOOLEAN, false) AS deleted,
       try_cast(regexp_extract(item ->> 'delivery_date', '^(\d{4}-\d\d-\d\d)(T|$)', 1) AS DATE)
           AS delivery_date,
       len(item -> '$.lines[*]')::INT AS line_count,
       (item ->> '$.calendar_event_resources[0].id')::BIGINT AS resource_id
FROM {page_items}
WHERE source <> 'product_pages'
