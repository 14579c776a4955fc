WITH live_orders AS (
    SELECT order_id, order_date, if(op IS NULL, o.status, l.status) AS status
    FROM stg_orders o LEFT JOIN latest_events l USING (order_id)
    WHERE op IS DISTINCT FROM 'd'
)
SELECT
    order_date::DATE::TIMESTAMP AS order_day,
    category,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS items_sold,
    sum(subtotal) AS gross_revenue,
    sum(if(status = 'completed', subtotal, 0)) AS net_revenue
FROM live_orders JOIN stg_order_items USING (order_id)
GROUP BY ALL
