SELECT customer_id, ref, body FROM {create_documents} WHERE NOT is_strict
