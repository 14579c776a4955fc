SELECT
    date_day,
    count(order_id) AS total_orders,
    sum(if(order_id IS NULL, 0, total_amount)) AS gross_amount,
    sum(if(order_id IS NULL, 0, net_amount)) AS net_sales_revenue,
    (sum(net_amount) * 100)::DOUBLE / (count(*) * 100) AS average_order_value
FROM (SELECT DATE '2026-01-01' + number::INT AS date_day FROM range(365) days (number))
LEFT JOIN measured_orders ON order_date::DATE = date_day
GROUP BY ALL
