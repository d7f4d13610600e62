FROM {existing_orders} WHERE is_latest AND NOT deleted
