SELECT * EXCLUDE (raw) FROM items_with_raw
