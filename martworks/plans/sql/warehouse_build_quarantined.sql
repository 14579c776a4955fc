WITH sole_customers AS (
    SELECT customer_id FROM (SELECT DISTINCT * FROM raw_customers) GROUP BY ALL HAVING count(*) = 1
),
sole_orders AS (
    SELECT order_id FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY ALL HAVING count(*) = 1
),
sole_items AS (
    SELECT order_item_id FROM (SELECT DISTINCT * FROM raw_order_items)
    GROUP BY ALL HAVING count(*) = 1
),
kept_customers AS (
    SELECT DISTINCT * FROM stg_customers SEMI JOIN sole_customers USING (customer_id)
    WHERE email IS NOT NULL AND created_at IS NOT NULL
),
kept_orders AS (
    SELECT DISTINCT * FROM measured_orders
    SEMI JOIN sole_orders USING (order_id) SEMI JOIN kept_customers USING (customer_id)
    WHERE order_date <= TIMESTAMP '2026-11-01 01:00:00'
        AND status IN ('completed', 'returned', 'cancelled')
),
kept_lines AS (
    SELECT DISTINCT * FROM stg_order_items SEMI JOIN sole_items USING (order_item_id)
    JOIN kept_orders USING (order_id)
    WHERE category IS NOT NULL AND unit_price > 0 AND quantity > 0 AND subtotal > 0
)
SELECT 'stg_customers' AS relation, count(*) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) - count(*) AS quarantined,
    0::DECIMAL(38, 2) AS net_amount
FROM kept_customers
UNION ALL
SELECT 'stg_orders', count(*),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) - count(*), 0
FROM kept_orders
UNION ALL
SELECT 'stg_order_items', count(*),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_order_items)) - count(*), 0
FROM kept_lines
UNION ALL
SELECT 'dim_customers', count(*), 0, (SELECT coalesce(sum(net_amount), 0) FROM kept_orders)
FROM kept_customers
UNION ALL
SELECT 'fct_daily_sales', count(DISTINCT (order_date::DATE, category)), 0,
    coalesce(sum(subtotal) FILTER (status = 'completed'), 0)
FROM kept_lines
