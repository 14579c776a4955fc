SELECT *, failures = 0 AS passed
FROM (VALUES
    ('stg_customers', 'unique', 'customer_id',
        (SELECT count(*)
            FROM (SELECT 1 FROM stg_customers GROUP BY customer_id HAVING count(customer_id) > 1))),
    ('stg_customers', 'not_null', 'customer_id',
        (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL)),
    ('stg_customers', 'not_null', 'email',
        (SELECT count(*) FROM stg_customers WHERE email IS NULL)),
    ('stg_customers', 'not_null', 'created_at',
        (SELECT count(*) FROM stg_customers WHERE created_at IS NULL)),
    ('stg_orders', 'unique', 'order_id',
        (SELECT count(*)
            FROM (SELECT 1 FROM stg_orders GROUP BY order_id HAVING count(order_id) > 1))),
    ('stg_orders', 'not_null', 'order_id',
        (SELECT count(*) FROM stg_orders WHERE order_id IS NULL)),
    ('stg_orders', 'not_null', 'customer_id',
        (SELECT count(*) FROM stg_orders WHERE customer_id IS NULL)),
    ('stg_orders', 'not_null', 'status', (SELECT count(*) FROM stg_orders WHERE status IS NULL)),
    ('stg_orders', 'not_null', 'order_date',
        (SELECT count(*) FROM stg_orders WHERE order_date IS NULL)),
    ('stg_orders', 'relationships', 'customer_id',
        (SELECT count(customer_id) FROM stg_orders ANTI JOIN stg_customers USING (customer_id))),
    ('stg_orders', 'accepted_values', 'status',
        (SELECT count(*) FROM stg_orders
            WHERE status NOT IN ('completed', 'returned', 'cancelled'))),
    ('stg_orders', 'no_future', 'order_date',
        (SELECT count(*) FROM stg_orders WHERE order_date > TIMESTAMP '2026-11-01 01:00:00')),
    ('stg_order_items', 'unique', 'order_item_id',
        (SELECT count(*)
            FROM (SELECT 1 FROM stg_order_items
                GROUP BY order_item_id HAVING count(order_item_id) > 1))),
    ('stg_order_items', 'not_null', 'order_item_id',
        (SELECT count(*) FROM stg_order_items WHERE order_item_id IS NULL)),
    ('stg_order_items', 'not_null', 'order_id',
        (SELECT count(*) FROM stg_order_items WHERE order_id IS NULL)),
    ('stg_order_items', 'not_null', 'unit_price',
        (SELECT count(*) FROM stg_order_items WHERE unit_price IS NULL)),
    ('stg_order_items', 'not_null', 'quantity',
        (SELECT count(*) FROM stg_order_items WHERE quantity IS NULL)),
    ('stg_order_items', 'relationships', 'order_id',
        (SELECT count(order_id) FROM stg_order_items ANTI JOIN stg_orders USING (order_id))),
    ('stg_order_items', 'positive', 'subtotal',
        (SELECT count(*) FROM stg_order_items
            WHERE unit_price <= 0 OR quantity <= 0 OR subtotal <= 0)),
    ('dim_customers', 'unique', 'customer_id',
        (SELECT count(*)
            FROM (SELECT 1 FROM dim_customers GROUP BY customer_id HAVING count(customer_id) > 1))),
    ('dim_customers', 'not_null', 'customer_id',
        (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL)),
    ('dim_customers', 'not_null', 'total_orders',
        (SELECT count(*) FROM dim_customers WHERE total_orders IS NULL)),
    ('dim_customers', 'not_null', 'lifetime_spend',
        (SELECT count(*) FROM dim_customers WHERE lifetime_spend IS NULL)),
    ('fct_daily_sales', 'not_null', 'order_day',
        (SELECT count(*) FROM fct_daily_sales WHERE order_day IS NULL)),
    ('fct_daily_sales', 'not_null', 'category',
        (SELECT count(*) FROM fct_daily_sales WHERE category IS NULL)),
    ('fct_daily_sales', 'not_null', 'total_orders',
        (SELECT count(*) FROM fct_daily_sales WHERE total_orders IS NULL)),
    ('fct_daily_sales', 'not_null', 'gross_revenue',
        (SELECT count(*) FROM fct_daily_sales WHERE gross_revenue IS NULL)),
    ('fct_daily_sales', 'not_null', 'net_revenue',
        (SELECT count(*) FROM fct_daily_sales WHERE net_revenue IS NULL)),
    ('fct_daily_sales', 'le_gross', 'net_revenue',
        (SELECT count(*) FROM fct_daily_sales WHERE net_revenue > gross_revenue))
) AS counted (relation, check_type, column_name, failures)
