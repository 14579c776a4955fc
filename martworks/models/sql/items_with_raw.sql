SELECT * REPLACE (read_money(unit_price) AS unit_price, read_money(subtotal) AS subtotal), raw
FROM raw_order_items raw
