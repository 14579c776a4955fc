SELECT
    order_id, customer_id, order_date, status, total_amount,
    year(order_date)::INT AS order_year, month(order_date)::INT AS order_month
FROM deliveries
WHERE order_date IS NOT NULL
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY order_id)
