SELECT
    order_date::DATE::TIMESTAMP AS order_day,
    category,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS items_sold,
    sum(subtotal) AS gross_revenue,
    sum(if(status = 'completed', subtotal, 0)) AS net_revenue
FROM last_deliveries JOIN stg_order_items USING (order_id)
GROUP BY ALL
