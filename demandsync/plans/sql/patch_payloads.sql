SELECT customer_id, ref, order_id, body FROM {patch_documents} WHERE pass = 'plain'
