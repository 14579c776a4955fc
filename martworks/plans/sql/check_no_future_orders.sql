SELECT order_id, customer_id, order_date FROM stg_orders
WHERE order_date > TIMESTAMP '2026-11-01 01:00:00'
