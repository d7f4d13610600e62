-- All stored pages. `page` is the parsed body of those that are one complete JSON object.
WITH bodies AS (
    SELECT 'product_pages' AS source, * FROM product_pages
    UNION ALL BY NAME SELECT 'order_pages' AS source, * FROM order_pages
    UNION ALL BY NAME SELECT 'readback_pages' AS source, * FROM readback_pages
), parsed AS (
    SELECT *, if(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL) AS page
    FROM bodies
)
SELECT *, coalesce(json_type(page, '$.results') = 'ARRAY', false) AS readable FROM parsed
