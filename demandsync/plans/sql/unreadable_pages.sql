SELECT source, page_no, customer_id,
       CASE WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN page IS NULL THEN 'not_json'
            ELSE 'no_results' END AS reason,
       coalesce(length(body), 0)::INT AS body_length
FROM {stored_pages}
WHERE NOT readable
