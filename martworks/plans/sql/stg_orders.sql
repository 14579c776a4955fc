SELECT * EXCLUDE (raw) FROM orders_with_raw
