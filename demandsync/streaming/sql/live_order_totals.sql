SELECT o.customer_id, o.order_id, page_no, ref, delivery_date, line_count,
       coalesce(sum(qty), 0)::DECIMAL(28, 4) AS total_qty
FROM {live_orders} o LEFT JOIN {existing_lines} USING (page_no, item_pos)
GROUP BY ALL
