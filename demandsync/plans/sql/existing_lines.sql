WITH parsed AS (
    SELECT *,
           [try_cast(regexp_extract(amount, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DECIMAL(18, 4))
            FOR amount IN json_extract_string(line, ['qty', 'unit_sales_price', 'unit_cost_price'])]
               AS amounts
    FROM {listed_lines}
    WHERE source = 'order_pages'
)
SELECT page_no, item_pos, line_pos, customer_id, order_id, (line ->> 'id')::BIGINT AS line_id,
       (line ->> 'product_id')::BIGINT AS product_id, line ->> 'line_text' AS line_text,
       amounts[1] AS qty, amounts[2] AS unit_sales_price, amounts[3] AS unit_cost_price,
       (line ->> 'discount_per')::DECIMAL(18, 4) AS discount_per
FROM parsed
