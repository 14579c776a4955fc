SELECT order_id, customer_id, order_date, status, total_amount
FROM watermarked_deliveries
WHERE is_loaded
QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY order_id)
