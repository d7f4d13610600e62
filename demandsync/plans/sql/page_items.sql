SELECT source, page_no, customer_id, fetched_at,
       generate_subscripts(items, 1)::INT AS item_pos, unnest(items) AS item
FROM (SELECT *, page -> '$.results[*]' AS items FROM {stored_pages} WHERE readable)
