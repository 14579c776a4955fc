SELECT 'stg_customers' AS relation, count(*) AS row_count, 0::DECIMAL(38, 2) AS amount_total
FROM stg_customers
UNION ALL SELECT 'stg_orders', count(*), coalesce(sum(total_amount), 0) FROM stg_orders
UNION ALL SELECT 'stg_order_items', count(*), coalesce(sum(subtotal), 0) FROM stg_order_items
UNION ALL SELECT 'dim_customers', count(*), coalesce(sum(lifetime_spend), 0) FROM dim_customers
UNION ALL SELECT 'fct_daily_sales', count(*), coalesce(sum(net_revenue), 0) FROM fct_daily_sales
