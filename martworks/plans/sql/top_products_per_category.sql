WITH products AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month,
        category,
        product_id,
        count(DISTINCT order_id) AS total_orders,
        coalesce(sum(quantity), 0)::BIGINT AS items_sold,
        coalesce(sum(subtotal) FILTER (status = 'completed'), 0) AS net_revenue
    FROM order_lines
    WHERE order_date IS NOT NULL AND category IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_month, category,
    row_number() OVER (PARTITION BY order_month, category ORDER BY net_revenue DESC,
        product_id)::INT AS position,
    product_id, total_orders, items_sold, net_revenue
FROM products
QUALIFY position <= 5
