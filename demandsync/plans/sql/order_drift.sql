WITH stored AS (
    SELECT o.customer_id, o.ref, e.line_pos, e.qty AS held, coalesce(sum(d.qty), 0) AS wanted,
           if(count(d.qty) = 0, 'stale', 'matched') AS kind
    FROM {existing_order_lookup} o
    JOIN {existing_lines} e USING (page_no, item_pos)
    LEFT JOIN {order_line_diff} d
        ON d.customer_id = o.customer_id AND d.ref = o.ref AND d.line_pos = e.line_pos
    WHERE o.state = 'live'
    GROUP BY o.customer_id, o.ref, e.line_pos, e.qty
), lines AS (
    FROM stored
    UNION ALL
    SELECT customer_id, ref, NULL, 0, qty, 'missing' FROM {order_line_diff} WHERE is_new
)
SELECT customer_id, service_date, ref, order_id, sum(wanted)::BIGINT AS wanted_meals,
       coalesce(sum(held), 0)::DECIMAL(28, 4) AS held_meals,
       sum(if(held > wanted, held - wanted, 0))::DECIMAL(28, 4) AS excess_meals,
       sum(if(held < wanted, wanted - held, 0))::DECIMAL(28, 4) AS short_meals,
       count(*) FILTER (kind = 'missing') AS missing_lines,
       count(*) FILTER (kind = 'stale') AS stale_lines,
       count(*) FILTER (held IS NULL) AS unreadable_lines
FROM {existing_order_lookup} JOIN lines USING (customer_id, ref)
GROUP BY ALL
HAVING bool_or(held IS DISTINCT FROM wanted)
