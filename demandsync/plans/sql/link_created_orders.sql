SELECT customer_id, ref, 'PATCH' AS method, order_id, body
FROM {patch_documents}
WHERE pass = 'link'
