-- The order that a lookup by ref finds, under the plain rules and under the strict ones.
SELECT *
FROM {existing_orders}, (VALUES (false), (true)) AS rules (is_strict)
WHERE ref <> '' AND NOT (is_strict AND deleted)
QUALIFY row_number() OVER (PARTITION BY is_strict, customer_id, ref ORDER BY page_no, item_pos) = 1
