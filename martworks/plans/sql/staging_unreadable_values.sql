WITH counts (relation, column_name, row_count, given, readable) AS (
    SELECT 'stg_customers', 'created_at', count(*), count(created_at),
        (SELECT count(created_at) FROM stg_customers)
    FROM raw_customers
    UNION ALL
    SELECT 'stg_orders', 'order_date', count(*), count(order_date),
        (SELECT count(order_date) FROM stg_orders)
    FROM raw_orders
    UNION ALL
    SELECT 'stg_orders', 'total_amount', count(*), count(total_amount),
        (SELECT count(total_amount) FROM stg_orders)
    FROM raw_orders
    UNION ALL
    SELECT 'stg_order_items', 'unit_price', count(*), count(unit_price),
        (SELECT count(unit_price) FROM stg_order_items)
    FROM raw_order_items
    UNION ALL
    SELECT 'stg_order_items', 'subtotal', count(*), count(subtotal),
        (SELECT count(subtotal) FROM stg_order_items)
    FROM raw_order_items
)
SELECT relation, column_name, row_count, row_count - given AS missing,
    given - readable AS unreadable
FROM counts
