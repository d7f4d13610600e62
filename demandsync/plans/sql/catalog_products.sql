SELECT page_no, item_pos, (item ->> 'id')::BIGINT AS product_id, item ->> 'name' AS product_name,
       row_number() OVER (PARTITION BY product_id ORDER BY page_no, item_pos) = 1 AS is_first
FROM {page_items}
WHERE source = 'product_pages'
