SELECT * FROM deliveries QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY order_id)
