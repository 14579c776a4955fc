SELECT 'stg_customers' AS relation, 'customer_id' AS column_name, customer_id AS row_id
FROM stg_customers WHERE customer_id IS NULL
UNION ALL SELECT 'stg_customers', 'email', customer_id FROM stg_customers WHERE email IS NULL
UNION ALL SELECT 'stg_customers', 'created_at', customer_id FROM stg_customers
WHERE created_at IS NULL
UNION ALL SELECT 'stg_orders', 'order_id', order_id FROM stg_orders WHERE order_id IS NULL
UNION ALL SELECT 'stg_orders', 'customer_id', order_id FROM stg_orders WHERE customer_id IS NULL
UNION ALL SELECT 'stg_orders', 'status', order_id FROM stg_orders WHERE status IS NULL
UNION ALL SELECT 'stg_orders', 'order_date', order_id FROM stg_orders WHERE order_date IS NULL
UNION ALL SELECT 'stg_order_items', 'order_item_id', order_item_id FROM stg_order_items
WHERE order_item_id IS NULL
UNION ALL SELECT 'stg_order_items', 'order_id', order_item_id FROM stg_order_items
WHERE order_id IS NULL
UNION ALL SELECT 'stg_order_items', 'unit_price', order_item_id FROM stg_order_items
WHERE unit_price IS NULL
UNION ALL SELECT 'stg_order_items', 'quantity', order_item_id FROM stg_order_items
WHERE quantity IS NULL
