SELECT * EXCLUDE (raw) FROM customers_with_raw
