SELECT * REPLACE (read_time(order_date) AS order_date, read_money(total_amount) AS total_amount)
FROM raw_order_deliveries
