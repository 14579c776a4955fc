SELECT *
FROM (VALUES
    ('stg_customers', (SELECT count(*) FROM stg_customers)),
    ('stg_orders', (SELECT count(*) FROM stg_orders)),
    ('stg_order_items', (SELECT count(*) FROM stg_order_items)),
    ('stg_lake_orders', (SELECT count(order_date) FROM stg_orders)),
    ('stg_orders_cdc_current', (SELECT count(*) FROM latest_events)),
    ('fct_orders_incremental', (SELECT count(DISTINCT order_id) FROM stg_orders)),
    ('time_spine', 365),
    ('dim_customers', (SELECT count(*) FROM dim_customers)),
    ('fct_daily_sales', (SELECT count(*) FROM fct_daily_sales)),
    ('customers_snapshot', (SELECT count(DISTINCT customer_id) FROM stg_customers))
) AS counted (relation, row_count)
