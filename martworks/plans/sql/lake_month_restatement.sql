WITH batch AS (
    SELECT * EXCLUDE (channel, delivered_at) FROM last_deliveries
    WHERE year(order_date) = 2026 AND month(order_date) IN (9, 10)
),
untouched AS (
    SELECT * FROM stg_orders
    WHERE order_date IS NOT NULL
        AND date_trunc('month', order_date) NOT IN (SELECT date_trunc('month', order_date)
            FROM batch)
)
SELECT
    order_id, customer_id, order_date, status, total_amount,
    year(order_date)::INT AS order_year, month(order_date)::INT AS order_month
FROM (SELECT * FROM batch UNION ALL SELECT * FROM untouched)
