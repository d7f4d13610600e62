WITH compared AS (
    SELECT d.customer_id, d.ref, d.pos, d.flight_no, d.product_id, d.line_pos AS taken_line_pos,
           taken.line_text AS taken_text,
           (SELECT min(e.line_pos)
            FROM {existing_lines} e
            WHERE e.page_no = o.page_no AND e.item_pos = o.item_pos AND e.product_id = d.product_id
              AND starts_with(lower(e.line_text), lower(d.flight_no) || ' - ')) AS strict_line_pos,
           count(*) OVER (PARTITION BY d.customer_id, d.ref, d.line_pos) AS takers
    FROM {order_line_diff} d
    JOIN {existing_order_lookup} o USING (customer_id, ref)
    JOIN {existing_lines} taken USING (page_no, item_pos, line_pos)
)
FROM compared WHERE strict_line_pos IS DISTINCT FROM taken_line_pos
