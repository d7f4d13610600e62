-- Each level is unnested with an outer join, so that a value of the wrong type is still seen.
WITH failed AS (
    SELECT *, try_cast(body AS JSON) -> '$.errors.lines' AS lines FROM {write_calls} WHERE NOT ok
), leaves AS (
    SELECT response_id, try_cast(l.key AS INT) + 1 AS pos, s.key || '.' || f.key AS field,
           m.value ->> '$' AS message,
           json_type(lines) = 'ARRAY' AND l.type = 'OBJECT'
               AND coalesce(s.type = 'ARRAY', true) AND coalesce(e.type = 'OBJECT', true)
               AND coalesce(f.type = 'ARRAY', true) AND coalesce(m.type = 'VARCHAR', true) AS fits
    FROM failed
    JOIN json_each(failed.lines) l ON true
    LEFT JOIN json_each(l.value) s ON true
    LEFT JOIN json_each(s.value) e ON true
    LEFT JOIN json_each(e.value) f ON true
    LEFT JOIN json_each(f.value) m ON true
), messages AS (
    FROM leaves QUALIFY bool_and(fits) OVER (PARTITION BY response_id) AND message IS NOT NULL
), paired AS (
    SELECT *, json_extract(try_cast(request_body AS JSON), '$.lines[*]')[pos] AS sent
    FROM failed LEFT JOIN messages USING (response_id)
)
SELECT response_id, customer_id, ref, method, status, pos,
       (sent ->> 'product_id')::BIGINT AS product_id, sent ->> 'line_text' AS line_text, field,
       coalesce(message, body) AS message
FROM paired
