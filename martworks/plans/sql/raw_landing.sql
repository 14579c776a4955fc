SELECT 'raw_customers' AS dataset, '' AS folder, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'raw_orders', '', count(*) FROM raw_orders
UNION ALL SELECT 'raw_order_items', '', count(*) FROM raw_order_items
UNION ALL SELECT 'undated_orders', '', count(*) FROM stg_orders WHERE order_date IS NULL
UNION ALL
SELECT 'order_lake', strftime(order_date, 'year=%Y/month=%m'), count(*)
FROM stg_orders
WHERE order_date IS NOT NULL
GROUP BY ALL
