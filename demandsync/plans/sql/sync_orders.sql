SELECT customer_id, ref, 'POST' AS method, NULL::BIGINT AS order_id, body FROM {create_payloads}
UNION ALL
SELECT customer_id, ref, 'PATCH', order_id, body FROM {patch_payloads}
