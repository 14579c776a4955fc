WITH runs AS (SELECT DISTINCT delivered_at AS run_at FROM deliveries),
seen_orders AS (
    SELECT * FROM runs JOIN deliveries ON delivered_at <= run_at
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY run_at, order_id)
),
seen_customers AS (
    SELECT * FROM runs JOIN extracts ON extracted_at <= run_at
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY run_at)
)
SELECT
    run_at,
    (SELECT count(*) FROM seen_orders o WHERE o.run_at = r.run_at) AS source_orders,
    (SELECT count(*) FROM seen_customers c WHERE c.run_at = r.run_at) AS customers,
    (
        SELECT count(DISTINCT order_id) FROM watermarked_deliveries
        WHERE is_loaded AND delivered_at <= r.run_at
    ) AS incremental_orders,
    (
        SELECT coalesce(sum(total_amount), 0)
        FROM seen_orders o JOIN seen_customers USING (run_at, customer_id)
        WHERE o.run_at = r.run_at AND status = 'completed'
    ) AS customer_spend,
    (
        SELECT coalesce(sum(subtotal), 0) FROM seen_orders o JOIN stg_order_items USING (order_id)
        WHERE o.run_at = r.run_at AND status = 'completed'
    ) AS net_revenue
FROM runs r
