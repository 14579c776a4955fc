SELECT
    customer_id,
    count(*) AS total_orders,
    coalesce(sum(total_amount) FILTER (status = 'completed'), 0) AS lifetime_spend,
    min(order_date) AS first_order_date,
    max(order_date) AS most_recent_order_date
FROM last_deliveries
WHERE customer_id IS NOT NULL
GROUP BY ALL
