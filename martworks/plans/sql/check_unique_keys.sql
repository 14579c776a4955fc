SELECT relation, key_value, count(*) AS occurrences
FROM (
    SELECT 'stg_customers' AS relation, customer_id AS key_value FROM stg_customers
    UNION ALL SELECT 'stg_orders', order_id FROM stg_orders
    UNION ALL SELECT 'stg_order_items', order_item_id FROM stg_order_items
    UNION ALL SELECT 'dim_customers', customer_id FROM dim_customers
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
