SELECT
    delivered_at,
    CASE
        WHEN customer_id IS NULL THEN 'null_customer'
        WHEN is_known IS NULL THEN 'unknown_customer'
        WHEN coalesce(status, '') NOT IN ('completed', 'returned', 'cancelled') THEN 'bad_status'
        WHEN order_date IS NULL THEN 'null_date'
        WHEN order_date > delivered_at + INTERVAL 1 HOUR THEN 'future_date'
        ELSE 'accepted'
    END AS verdict,
    count(*) AS row_count,
    coalesce(sum(total_amount), 0) AS amount
FROM delivered_rows
LEFT JOIN (SELECT DISTINCT customer_id, true AS is_known FROM stg_customers) USING (customer_id)
GROUP BY ALL
