WITH RECURSIVE readable_pages AS (
    SELECT customer_id, url, nullif(page ->> 'next', '') AS next,
           json_array_length(page, '$.results')::BIGINT AS order_count
    FROM {stored_pages}
    WHERE source = 'order_pages' AND readable
    QUALIFY row_number() OVER (PARTITION BY customer_id, url ORDER BY page_no) = 1
), walk AS (
    SELECT customer_id, arg_min(url, page_no) AS url, []::VARCHAR[] AS visited,
           0::BIGINT AS orders_reached
    FROM order_pages
    GROUP BY customer_id
    UNION ALL
    SELECT customer_id, next, list_append(visited, url), orders_reached + order_count
    FROM walk JOIN readable_pages USING (customer_id, url)
    WHERE NOT list_contains(visited, url)
)
SELECT customer_id,
       CASE WHEN url IS NULL THEN 'complete' WHEN list_contains(visited, url) THEN 'loop'
            ELSE 'gap' END AS ending,
       url AS stop_url, len(visited) AS pages_reached, orders_reached,
       (SELECT count(*) FROM readable_pages p WHERE p.customer_id = walk.customer_id) - len(visited)
           AS pages_unreached
FROM walk
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY len(visited) DESC) = 1
