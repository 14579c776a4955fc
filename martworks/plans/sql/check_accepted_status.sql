SELECT order_id, status FROM stg_orders WHERE status NOT IN ('completed', 'returned', 'cancelled')
