WITH shared_ids (table_name, id) AS (
    SELECT 'raw_customers', customer_id FROM (SELECT DISTINCT * FROM raw_customers)
    GROUP BY ALL HAVING count(*) > 1
    UNION ALL
    SELECT 'raw_orders', order_id FROM (SELECT DISTINCT * FROM raw_orders)
    GROUP BY ALL HAVING count(*) > 1
    UNION ALL
    SELECT 'raw_order_items', order_item_id FROM (SELECT DISTINCT * FROM raw_order_items)
    GROUP BY ALL HAVING count(*) > 1
),
judged_customers AS (
    SELECT DISTINCT raw, customer_id, concat_ws(',',
        if(customer_id IN (SELECT id FROM shared_ids WHERE table_name = 'raw_customers'),
            'shared_id', NULL),
        if(email IS NULL, 'null_email', NULL),
        if(created_at IS NULL, 'null_created_at', NULL)
    ) AS reasons
    FROM customers_with_raw
),
judged_orders AS (
    SELECT DISTINCT raw, order_id, concat_ws(',',
        if(order_id IN (SELECT id FROM shared_ids WHERE table_name = 'raw_orders'),
            'shared_id', NULL),
        CASE
            WHEN customer_id IS NULL THEN 'null_customer'
            WHEN customer_id NOT IN (SELECT customer_id FROM judged_customers WHERE reasons = '')
                THEN 'unknown_customer'
        END,
        if(status IN ('completed', 'returned', 'cancelled'), NULL, 'bad_status'),
        if(order_date IS NULL, 'null_date', NULL),
        if(order_date > TIMESTAMP '2026-11-01 01:00:00', 'future_date', NULL)
    ) AS reasons
    FROM orders_with_raw
),
judged_items AS (
    SELECT DISTINCT raw, concat_ws(',',
        if(order_item_id IN (SELECT id FROM shared_ids WHERE table_name = 'raw_order_items'),
            'shared_id', NULL),
        if(order_id IN (SELECT order_id FROM judged_orders WHERE reasons = ''),
            NULL, 'unknown_order'),
        if(category IS NULL, 'null_category', NULL),
        if(unit_price > 0, NULL, 'bad_unit_price'),
        if(quantity > 0, NULL, 'bad_quantity'),
        if(subtotal > 0, NULL, 'bad_subtotal')
    ) AS reasons
    FROM items_with_raw
),
judged (table_name, reasons) AS (
    SELECT 'raw_customers', reasons FROM judged_customers
    UNION ALL SELECT 'raw_orders', reasons FROM judged_orders
    UNION ALL SELECT 'raw_order_items', reasons FROM judged_items
)
SELECT table_name, reason, count(*) AS row_count,
    count(*) FILTER (reasons = reason) AS sole_reason_rows
FROM (SELECT *, unnest(string_split(reasons, ',')) AS reason FROM judged WHERE reasons <> '')
GROUP BY ALL
