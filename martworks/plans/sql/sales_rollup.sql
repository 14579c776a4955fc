SELECT
    ['month_category', 'month', 'category', 'total'][grouping(order_month, category) + 1] AS level,
    order_month,
    category,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS customers,
    coalesce(sum(quantity), 0)::BIGINT AS items_sold,
    coalesce(sum(subtotal), 0) AS gross_revenue,
    coalesce(sum(subtotal) FILTER (status = 'completed'), 0) AS net_revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM order_lines)
GROUP BY CUBE (order_month, category)
HAVING count(*) > 0
