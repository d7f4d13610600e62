SELECT customer_id, ref, 'POST' AS method, NULL::BIGINT AS order_id, body
FROM {create_documents}
WHERE is_strict
UNION ALL
SELECT customer_id, ref, 'PATCH', order_id, body FROM {patch_documents} WHERE pass = 'strict'
