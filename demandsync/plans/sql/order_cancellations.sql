WITH examined AS (
    SELECT o.customer_id, o.ref, o.order_id,
           if(w.state IS NULL, 'cancel_order', 'remove_lines') AS action
    FROM {first_orders} o
    LEFT JOIN {existing_order_lookup} w USING (customer_id, ref)
    ANTI JOIN (FROM {order_headers} WHERE ref_collision) USING (customer_id, ref)
    WHERE NOT o.is_strict AND NOT o.deleted AND regexp_full_match(o.ref, 'MealOrder_\d{8}')
), going AS (
    FROM {stale_order_lines} s
    WHERE reason = 'no_order_wanted' OR line_id IS NOT NULL AND NOT EXISTS (
        FROM {prefix_match_conflicts} c
        WHERE c.customer_id = s.customer_id AND c.ref = s.ref AND c.strict_line_pos = s.line_pos
    )
)
SELECT customer_id, ref, e.order_id, action, list_sort(list_distinct(list(line_id))) AS line_ids,
       count(line_pos) AS line_count, coalesce(sum(qty), 0)::DECIMAL(28, 4) AS removed_qty
FROM examined e LEFT JOIN going USING (customer_id, ref)
GROUP BY ALL
HAVING action = 'cancel_order' OR line_count > 0
