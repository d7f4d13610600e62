WITH priced AS (
    SELECT customer_id, product_id, coalesce(qty, 0)::DECIMAL(38, 4) AS qty,
           l.unit_sales_price AS price,
           coalesce(p.unit_sales_price, 0)::DECIMAL(18, 4) AS list_price,
           price <> list_price AS overridden
    FROM {live_lines} l LEFT JOIN prices p USING (product_id)
    WHERE product_id IS NOT NULL
)
SELECT customer_id, product_id, list_price, count(*) AS line_count,
       count(*) FILTER (overridden) AS overridden_lines,
       min(price) FILTER (overridden) AS min_price, max(price) FILTER (overridden) AS max_price,
       (sum(round(qty * (price - list_price), 2)) FILTER (overridden))::DECIMAL(28, 2) AS price_gap
FROM priced
GROUP BY ALL
HAVING overridden_lines > 0
