SELECT
    customer_id,
    count(*) AS total_orders,
    sum(total_amount) AS gross_amount,
    sum(net_amount) AS net_sales_revenue,
    (sum(net_amount) * 100)::DOUBLE / (count(*) * 100) AS average_order_value
FROM measured_orders
WHERE year(order_date) = 2026
GROUP BY ALL
