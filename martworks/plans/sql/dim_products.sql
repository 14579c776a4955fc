WITH names AS (
    SELECT product_id, first(product_name ORDER BY uses DESC, product_name) AS product_name
    FROM (SELECT product_id, product_name, count(*) AS uses FROM stg_order_items GROUP BY ALL)
    WHERE product_name IS NOT NULL
    GROUP BY product_id
),
categories AS (
    SELECT product_id, first(category ORDER BY uses DESC, category) AS category
    FROM (SELECT product_id, category, count(*) AS uses FROM stg_order_items GROUP BY ALL)
    WHERE category IS NOT NULL
    GROUP BY product_id
)
SELECT p.product_id, product_name, category, figures.*
FROM (SELECT DISTINCT product_id FROM stg_order_items WHERE product_id IS NOT NULL) p
LEFT JOIN names USING (product_id)
LEFT JOIN categories USING (product_id), LATERAL (
    SELECT
        count(DISTINCT order_id) AS total_orders,
        coalesce(sum(quantity), 0)::BIGINT AS items_sold,
        coalesce(sum(subtotal), 0) AS gross_revenue,
        coalesce(sum(subtotal) FILTER (status = 'completed'), 0) AS net_revenue,
        min(order_date) AS first_order_date,
        max(order_date) AS most_recent_order_date
    FROM order_lines l
    WHERE l.product_id = p.product_id
) figures
