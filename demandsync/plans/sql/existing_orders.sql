SELECT * EXCLUDE (source, fetched_at, item),
       row_number() OVER (
           PARTITION BY customer_id, order_id ORDER BY page_no DESC, item_pos DESC
       ) = 1 AS is_latest
FROM {listed_orders}
WHERE source = 'order_pages'
