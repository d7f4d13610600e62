SELECT l.*, o.ref FROM {existing_lines} l JOIN {live_orders} o USING (page_no, item_pos)
