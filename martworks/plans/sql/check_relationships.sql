SELECT 'stg_orders' AS relation, order_id AS row_id, customer_id AS missing_key
FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'stg_order_items', order_item_id, order_id
FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
WHERE order_id IS NOT NULL
