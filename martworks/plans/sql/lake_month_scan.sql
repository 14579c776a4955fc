SELECT
    order_id, customer_id, order_date, status, total_amount,
    year(order_date)::INT AS order_year, month(order_date)::INT AS order_month
FROM stg_orders
WHERE year(order_date) = 2026 AND month(order_date) = 10
